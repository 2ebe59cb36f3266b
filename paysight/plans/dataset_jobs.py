"""Dataset jobs: load the payments tables, check their constraints, export them as CSV.

Each job takes (spark, data_dir, ...); written output goes to a folder argument or,
by default, under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators import wide_payments as W
from paysight.operators.cleaning import clean_tables
from paysight.operators.constraints import check_constraints
from paysight.operators.metrics import with_payment_disputes
from paysight.plans.catalog_jobs import payments_tables
from paysight.session import work_dir, written
from paysight.sources import files
from paysight.sources.clustered import save_clustered
from paysight.sources.schemas import (
    FOREIGN_KEYS,
    PAYMENTS_SCHEMAS,
    PAYMENTS_TABLES,
    UNIQUE_KEYS,
    length_limit,
    primary_key,
)
from paysight.sources.store import replace_tables
from paysight.sources.tables import read_table, table_path


def _per_table(store: str, spark: SparkSession, measures) -> DataFrame:
    """One row per payments table of the folder `store`: its name and measures(name)."""
    parts = [
        read_table(spark, store, name).agg(*measures(name)).select(F.lit(name).alias("table_name"), "*") for name in PAYMENTS_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def _size(name: str) -> list[Column]:
    """Row count and greatest id of a table (null when its key is not a number)."""
    key = PAYMENTS_SCHEMAS[name].fields[0]
    max_id = F.max(key.name).cast("long") if key.dataType.typeName() == "long" else F.lit(None).cast("long")
    return [F.count(F.lit(1)).alias("row_count"), max_id.alias("max_id")]


def _contents(name: str) -> list[Column]:
    """Size of a table, its nulls over all columns and its characters over all text columns."""
    fields = PAYMENTS_SCHEMAS[name].fields
    nulls = sum((F.count_if(F.col(f.name).isNull()) for f in fields), F.lit(0))
    chars = [F.coalesce(F.sum(F.char_length(f.name)), F.lit(0)) for f in fields if f.dataType.typeName() == "string"]
    return [*_size(name), nulls.cast("long").alias("null_count"), sum(chars, F.lit(0)).cast("long").alias("text_length")]


def load_payments_dataset(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the eight payments tables under their declared schemas and replace the stored
    tables, parents before children; report row count and greatest id per table.

    A missing column or a value that does not fit its type fails the load, and the stored
    tables stay as they were: see sources.store. Rows are stored as given (no
    de-duplication). Payments are sorted by time within each file so that Parquet
    statistics let time-range filters skip row groups.
    """
    store = store_dir or f"{work_dir(spark)}/payments_store"
    for name in PAYMENTS_TABLES:
        missing = set(PAYMENTS_SCHEMAS[name].names) - set(spark.read.parquet(table_path(data_dir, name)).columns)
        if missing:
            raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    tables = payments_tables(spark, data_dir)
    tables["payments"] = tables["payments"].sortWithinPartitions("transaction_ts")
    return _per_table(replace_tables(spark, store, tables), spark, _size)


def load_payments_csv(spark: SparkSession, csv_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the eight payments tables from CSV folders (`<table>` in `csv_dir`, as written by
    export_tables_csv) and replace the stored tables, all or none.

    A missing folder, another header, a row with too few or too many fields or a value that
    does not fit its type fails the load. Reports what was stored: row count, greatest id,
    nulls and characters per table.
    """
    store = store_dir or f"{work_dir(spark)}/payments_store"
    tables = {name: files.read_csv(spark, f"{csv_dir}/{name}", PAYMENTS_SCHEMAS[name]) for name in PAYMENTS_TABLES}
    return _per_table(replace_tables(spark, store, tables), spark, _contents)


def enriched_payments(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the wide payments table, divided by month, to `table_dir` (default: under the
    session's shared checkpoint folder) in place of any earlier one, and read it back."""
    path = table_dir or f"{work_dir(spark)}/enriched_payments"
    tables = payments_tables(spark, data_dir)
    # Adaptive execution sizes the files: it splits large months and joins small ones.
    wide = W.enriched_payments(W.keyed_payments(tables).hint("rebalance", "month"), tables)
    wide.write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(wide.schema).parquet(path).select(*wide.columns)


def check_payment_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every primary-key, unique, not-null, length and foreign-key rule."""
    return check_constraints(payments_tables(spark, data_dir))


def clean_payments_dataset(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Split the payments tables into a store in which every declared constraint holds, and the
    rejected rows with their reasons, which are returned.

    The store (see sources.store) is replaced as a whole; its table rejected_rows has the rejected
    rows. A row whose parent is rejected goes too.
    """
    store = store_dir or f"{work_dir(spark)}/clean_payments_store"
    folder = replace_tables(spark, store, clean_tables(payments_tables(spark, data_dir), written))
    return spark.read.parquet(table_path(folder, "rejected_rows"))


def cluster_payments_dataset(
    spark: SparkSession, data_dir: str, database: str = "clustered_payments", location: str | None = None, buckets: int = 32
) -> DataFrame:
    """Store the payments tables in a catalog database, payments once and in the same buckets as
    their disputes, and report from it how often each payment status was disputed.

    Other reports read the database as the data folder `catalog:<database>`.
    """
    where = location or f"{work_dir(spark)}/{database}"
    folder = save_clustered(spark, payments_tables(spark, data_dir), database, where, buckets)
    payments = with_payment_disputes(read_table(spark, folder, "payments"), read_table(spark, folder, "disputes"))
    disputes = F.coalesce(F.sum("dispute_count"), F.lit(0)).alias("dispute_count")
    return payments.groupBy("status").agg(F.count("*").alias("payments"), F.count("dispute_count").alias("disputed_payments"), disputes)


CLUSTER_PAYMENTS_DATASET_SQL = (
    "WITH p AS (SELECT DISTINCT transaction_id, status FROM payments), "
    "d AS (SELECT transaction_id, count(*) AS n FROM disputes GROUP BY transaction_id) "
    "SELECT status, count(*) AS payments, count(n) AS disputed_payments, coalesce(sum(n), 0)::BIGINT AS dispute_count "
    "FROM p LEFT JOIN d USING (transaction_id) GROUP BY status"
)


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each payments table as a CSV folder; report the data lines written per table."""
    out = out_dir or f"{work_dir(spark)}/csv_export"
    counts = []
    for name in PAYMENTS_TABLES:
        files.write_csv(read_table(spark, data_dir, name), f"{out}/{name}")
        rows = files.read_csv(spark, f"{out}/{name}", PAYMENTS_SCHEMAS[name])
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


ENRICHED_PAYMENTS_SQL = (
    "WITH p AS (SELECT DISTINCT * FROM payments), d AS (SELECT transaction_id, count(*) AS n FROM disputes GROUP BY transaction_id) "
    "SELECT p.transaction_id, p.transaction_ts, date_trunc('month', p.transaction_ts)::DATE AS month, p.amount, p.status, "
    "p.transaction_type, s.state_name, s.region, us.region, u.user_segment, m.merchant_name, c.category_name, c.category_group, "
    "sb.bank_name, ib.bank_name, coalesce(d.n, 0) AS dispute_count FROM p LEFT JOIN states s ON s.state_code = p.state_code "
    "LEFT JOIN users u ON u.user_id = p.user_id LEFT JOIN states us ON us.state_code = u.state_code "
    "LEFT JOIN merchants m ON m.merchant_id = p.merchant_id LEFT JOIN merchant_categories c ON c.category_id = m.category_id "
    "LEFT JOIN banks sb ON sb.bank_id = m.settlement_bank_id LEFT JOIN cards k ON k.card_id = p.card_id "
    "LEFT JOIN banks ib ON ib.bank_id = k.bank_id LEFT JOIN d ON d.transaction_id = p.transaction_id"
)

# Reference SQL (DuckDB, views named after the tables). Rows are stored as given, so
# the load reports the input's counts and greatest ids, and the export its counts.
def _per_table_sql(select_for) -> str:
    return " UNION ALL ".join(select_for(name) for name in PAYMENTS_TABLES)


LOAD_PAYMENTS_DATASET_SQL = _per_table_sql(
    lambda n: f"SELECT '{n}' AS table_name, count(*) AS row_count, "
    + (f"max({primary_key(n)})::BIGINT" if n != "states" else "NULL::BIGINT")
    + f" AS max_id FROM {n}"
)

EXPORT_TABLES_CSV_SQL = _per_table_sql(lambda n: f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}")


def _constraint_sql() -> str:
    parts = []
    for name in PAYMENTS_TABLES:
        for rule, col in [("primary_key", primary_key(name))] + [("unique", c) for t, c in UNIQUE_KEYS if t == name]:
            parts.append(
                f"SELECT '{name}' AS table_name, '{rule}' AS rule, '{name}.{col}' AS column_name, "
                f"coalesce(sum(CASE WHEN {col} IS NULL OR n > 1 THEN n ELSE 0 END), 0)::BIGINT AS violations "
                f"FROM (SELECT {col}, count(*) AS n FROM {name} GROUP BY {col})"
            )
        for field in PAYMENTS_SCHEMAS[name].fields:
            if not field.nullable:
                parts.append(
                    f"SELECT '{name}', 'not_null', '{name}.{field.name}', count(*) FILTER (WHERE {field.name} IS NULL) FROM {name}"
                )
            limit = length_limit(name, field.name)
            if limit is not None:
                parts.append(
                    f"SELECT '{name}', 'length', '{name}.{field.name}', count(*) FILTER (WHERE length({field.name}) > {limit}) "
                    f"FROM {name}"
                )
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{child}.{ccol}', count(*) FROM {child} c WHERE c.{ccol} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})"
        )
    return " UNION ALL ".join(parts)


CHECK_PAYMENT_CONSTRAINTS_SQL = _constraint_sql()
