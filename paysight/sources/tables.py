"""Scans of the stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.sources.schemas import ALL_SCHEMAS, FIXED_TABLE_MAX_ROWS


#: A data folder written as this and a database's name stands for the tables of that database.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table under its declared schema (any table when undeclared).

    The declared schema keeps column types stable whatever the files hold, and lets
    Catalyst prune columns and push filters into the Parquet scan. Tables of a catalog
    database bring their own schema, and their buckets.
    """
    if data_dir.startswith(CATALOG):
        return spark.table(f"`{data_dir.removeprefix(CATALOG)}`.`{name}`")
    reader = spark.read
    schema = ALL_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def copies_removed(df: DataFrame) -> DataFrame:
    """Keep one of each group of exact copies.

    A hash aggregate over all columns: every map task first removes the copies it
    holds (map-side combine), so even a group of copies holding a large share of all
    rows reaches the shuffle as at most one row per task, and no sort-based
    aggregate is needed. Callers select only the columns they need first.
    """
    return df.distinct()


def unique_payments(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction_id (rows sharing it are copies of one payment).

    Only the needed columns are kept before the de-duplication, and filters applied
    before it reach the scan.
    """
    if columns is not None:
        keep = ["transaction_id"] + [c for c in columns if c != "transaction_id"]
        payments = payments.select(*keep)
    return copies_removed(payments)


# Size checks already made, by table and plan: a fixed table is counted once.
_WITHIN_BOUND: dict[tuple[str, int], bool] = {}


def lookup(df: DataFrame, name: str) -> DataFrame:
    """Mark a fixed-size lookup table for broadcast after checking its size.

    Only the tables declared fixed get the hint, and only while the data holds no
    more rows than the declared bound; otherwise the join is left to the planner
    (sort-merge, or a broadcast chosen by adaptive execution from runtime sizes).
    """
    bound = FIXED_TABLE_MAX_ROWS.get(name)
    if bound is None:
        return df
    key = (name, df.semanticHash())
    if key not in _WITHIN_BOUND:
        _WITHIN_BOUND[key] = df.limit(bound + 1).count() <= bound
    return F.broadcast(df) if _WITHIN_BOUND[key] else df


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return lookup(read_table(spark, data_dir, name), name)
