import datetime as dt

from pyspark.sql import functions as F
from paysight.plans import synth_jobs as J
from paysight.sources.tables import read_table


def _lookups(spark, folder):
    return [read_table(spark, folder, n) for n in ("states", "banks", "merchant_categories")]


def test_history_continues(spark, odd):
    stored = read_table(spark, odd, "payments").agg(F.count_distinct("transaction_id"), F.max("transaction_id")).first()
    more = J.continue_payment_history(spark, odd, seed=5)
    found = more.agg(F.count("*"), F.count_distinct("transaction_id"), F.min("transaction_id"), F.min(F.year("transaction_ts")), F.max(F.year("transaction_ts"))).first()
    assert tuple(found) == (stored[0], stored[0], stored[1] + 1, 2027, 2027)
    again = J.continue_payment_history(spark, odd, seed=5)
    assert more.exceptAll(again).count() == 0
    assert J.continue_payment_history(spark, odd, n_payments=10).count() == 10
