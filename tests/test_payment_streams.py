"""Daily metrics kept by a stream equal a full recount, for any split and after restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest

from paysight.plans.stream_jobs import STREAM_DAILY_METRICS_SQL, stream_daily_metrics
from paysight.streaming.payment_streams import daily_metrics, update_daily_metrics

from .oracle import assert_same, duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stream_equals_recount(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(rows_of(stream_daily_metrics(spark, data)), sql_rows(duck(data), STREAM_DAILY_METRICS_SQL))


@pytest.mark.parametrize("first", ["payments", "disputes"])
def test_arrival_in_parts_with_restarts(spark, sf0001, scratch_dir, first):
    """Rows in random order, copies in different batches, and either table first."""
    live = {name: f"{scratch_dir}/{name}" for name in ("payments", "disputes")}
    parts = []
    for name, folder in live.items():
        os.makedirs(folder)
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        order = random.Random(5).sample(range(table.num_rows), table.num_rows)
        step = -(-table.num_rows // 3)
        parts += [(name != first, f"{folder}/{i}.parquet", table.take(order[i * step : (i + 1) * step])) for i in range(3)]
    store, checkpoint = f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"
    for n, (_, path, rows) in enumerate(sorted(parts, key=lambda p: p[:2]), start=1):
        pq.write_table(rows, path)
        if n % 2 == 0:
            out = update_daily_metrics(spark, live["payments"], live["disputes"], store, checkpoint, files_per_batch=1)
    assert_same(rows_of(out), sql_rows(duck(sf0001), STREAM_DAILY_METRICS_SQL))
    before = sorted(os.listdir(store))
    again = update_daily_metrics(spark, live["payments"], live["disputes"], store, checkpoint)
    assert rows_of(again.orderBy("day", "state_code", "transaction_type")) == rows_of(daily_metrics(spark, store).orderBy("day", "state_code", "transaction_type"))
    assert sorted(os.listdir(store)) == before


def test_arrivals_are_kept_in_tables_not_in_streaming_state(spark, sf0001, scratch_dir):
    """State would take memory for every payment that ever arrived."""
    checkpoint = f"{scratch_dir}/checkpoint"
    update_daily_metrics(spark, f"{sf0001}/payments.parque[t]", f"{sf0001}/disputes.parque[t]", f"{scratch_dir}/store", checkpoint)
    assert "offsets" in os.listdir(checkpoint) and "state" not in os.listdir(checkpoint)
