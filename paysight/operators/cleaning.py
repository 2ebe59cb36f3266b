"""Separation of the payments tables into rows that keep every declared constraint and rows that do not.

Tables are judged parents first, so that a foreign key has to find its parent among the rows that
were kept. What breaks a rule is looked up by value: the values that repeat or lack a parent are
found by map-side-combined aggregates over single columns. They are few in usual data, and adaptive
execution then joins them without moving the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.sources.schemas import FOREIGN_KEYS, PAYMENTS_SCHEMAS, PAYMENTS_TABLES, UNIQUE_KEYS, length_limit, primary_key
from paysight.sources.tables import copies_removed


def _repeated(df: DataFrame, column: str, key: str) -> DataFrame:
    """(value, lowest): the values that several rows have, with the lowest key among these rows."""
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"), F.min(key).alias("lowest"))
    return counted.where("n > 1 and value is not null").select("value", "lowest")


def with_reasons(df: DataFrame, table: str, kept: Mapping[str, DataFrame]) -> DataFrame:
    """df with the array column reasons: `rule:column` for each rule that the row breaks, sorted.

    kept holds the judged rows of the parent tables. A row breaks primary_key if its key is null or
    another row has it; unique if the value is null or a row with a lower key has it; not_null and
    length by its own value; foreign_key if a value that is not null has no parent in kept.
    """
    key, found = primary_key(table), {}
    lookups: list[tuple[str, str, DataFrame, Callable[[Column], Column]]] = [("primary_key", key, _repeated(df, key, key), lambda hit: hit.isNotNull())]
    for name, column in UNIQUE_KEYS:
        if name == table:
            lookups.append(("unique", column, _repeated(df, column, key), lambda hit: hit.isNotNull() & ~F.col(key).eqNullSafe(hit)))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == table:
            values = df.select(F.col(column).alias("value")).where("value is not null").distinct()
            orphans = values.join(kept[parent].select(F.col(parent_column).alias("value")), "value", "left_anti")
            lookups.append(("foreign_key", column, orphans.withColumn("lowest", F.lit(True)), lambda hit: hit.isNotNull()))

    out = df
    for i, (rule, column, values, broken) in enumerate(lookups):
        hit = f"_hit{i}"
        out = out.join(values.select(F.col("value").alias(column), F.col("lowest").alias(hit)), column, "left")
        found[rule, column] = broken(F.col(hit)) if rule == "foreign_key" else F.col(column).isNull() | broken(F.col(hit))
    for field in PAYMENTS_SCHEMAS[table].fields:
        limit = length_limit(table, field.name)
        if not field.nullable:
            found["not_null", field.name] = F.col(field.name).isNull()
        if limit is not None:
            found["length", field.name] = F.char_length(field.name) > limit
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(f"{rule}:{column}")) for (rule, column), broken in found.items()]))
    return out.select(*df.columns, F.array_sort(reasons).alias("reasons"))


def clean_tables(tables: Mapping[str, DataFrame], store: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """The tables without the rows that break a rule, and the table rejected_rows: table_name,
    row_id (first column as text) and reasons of these rows. Copies of a payment count once.

    store(df, name) writes a judged table once and reads it back, for all that depend on it.
    """
    kept: dict[str, DataFrame] = {}
    rejected = None
    for name in PAYMENTS_TABLES:
        df = copies_removed(tables[name]) if name == "payments" else tables[name]
        judged = store(with_reasons(df, name, kept), f"judged-{name}")
        kept[name] = judged.where(F.size("reasons") == 0).drop("reasons")
        broken = judged.where(F.size("reasons") > 0)
        rows = broken.select(F.lit(name).alias("table_name"), F.col(primary_key(name)).cast("string").alias("row_id"), "reasons")
        rejected = rows if rejected is None else rejected.unionByName(rows)
    return {**kept, "rejected_rows": rejected}
