"""Violations of the payments schema's primary-key, unique, not-null, length and
foreign-key rules, counted over the data (Parquet enforces none of them).

Each table is scanned once for its not-null and length rules (one conditional
aggregation); key rules count values per key with map-side partial aggregation;
foreign keys first count child rows per value, so a hot value is one row, then
anti-join the distinct values against the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.sources.schemas import (
    FOREIGN_KEYS,
    PAYMENTS_SCHEMAS,
    PAYMENTS_TABLES,
    UNIQUE_KEYS,
    length_limit,
    primary_key,
)

_OUT = ["table_name", "rule", "column_name", "violations"]


def _row(table: str, rule: str, column: str, violations) -> list:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(f"{table}.{column}").alias("column_name"), violations]


def key_violations(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    """Rows whose key is null or equal to another row's (every copy counts)."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(column).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_value.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
        *_row(table, rule, column, F.col("violations"))
    )


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """Not-null and length violations of one table, in a single pass."""
    measures = []
    labels = []
    for field in PAYMENTS_SCHEMAS[table].fields:
        if not field.nullable:
            labels.append(("not_null", field.name))
            measures.append(F.count_if(F.col(field.name).isNull()))
        limit = length_limit(table, field.name)
        if limit is not None:
            labels.append(("length", field.name))
            measures.append(F.count_if(F.length(F.col(field.name)) > limit))
    counts = df.agg(F.array(*[m.cast("long") for m in measures]).alias("v"))
    label_col = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(f"{table}.{c}").alias("column_name")) for r, c in labels])
    z = counts.select(F.arrays_zip(label_col.alias("l"), F.col("v").alias("n")).alias("z"))
    return z.select(F.explode("z").alias("e")).select(
        F.lit(table).alias("table_name"), F.col("e.l.rule").alias("rule"), F.col("e.l.column_name").alias("column_name"),
        F.col("e.n").alias("violations"),
    )


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null child values with no parent row, for all foreign keys in one join.

    Each child table is read once for all its keys. Values are compared as text, so that keys
    of different types fit in one column.
    """
    counted, parents = [], []
    for child in dict.fromkeys(fk[0] for fk in FOREIGN_KEYS):
        keys = [fk for fk in FOREIGN_KEYS if fk[0] == child]
        pairs = F.array(*[F.struct(F.lit(f"{child}.{c}").alias("column_name"), F.col(c).cast("string").alias("value")) for _, c, _, _ in keys])
        values = tables[child].select(F.explode(pairs).alias("v")).select("v.*").where(F.col("value").isNotNull())
        counted.append(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    for parent, column in dict.fromkeys(fk[2:] for fk in FOREIGN_KEYS):
        names = F.array(*[F.lit(f"{fk[0]}.{fk[1]}") for fk in FOREIGN_KEYS if fk[2:] == (parent, column)])
        parents.append(tables[parent].select(F.explode(names).alias("column_name"), F.col(column).cast("string").alias("value")))
    orphans = reduce(DataFrame.unionByName, counted).join(reduce(DataFrame.unionByName, parents), ["column_name", "value"], "left_anti")
    # A row for each rule, so that one without violations shows 0.
    spark = orphans.sparkSession
    rules = spark.createDataFrame([(f"{fk[0]}.{fk[1]}", 0) for fk in FOREIGN_KEYS], "column_name string, n long")
    total = orphans.select("column_name", "n").unionByName(rules).groupBy("column_name").agg(F.sum("n").alias("violations"))
    return total.select(F.substring_index("column_name", ".", 1).alias("table_name"), F.lit("foreign_key").alias("rule"), "column_name", "violations")


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule (even at zero): table_name, rule, column_name, violations."""
    parts = []
    for table in PAYMENTS_TABLES:
        df = tables[table]
        parts.append(key_violations(df, table, primary_key(table), "primary_key"))
        parts.append(column_violations(df, table))
    for table, column in UNIQUE_KEYS:
        parts.append(key_violations(tables[table], table, column, "unique"))
    parts.append(foreign_key_violations(tables))
    return reduce(DataFrame.unionByName, parts).select(*_OUT)
