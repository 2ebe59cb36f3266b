"""Audit of logged SQL text against the assistant's read-only policy.

The audit is lexical: it masks literals and comments, then checks, in order,
statement count, statement kind, SELECT ... INTO, the tables read and the functions
called, and finally caps the outer row limit. It executes nothing and is not a
security boundary; it classifies a log of statements in one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions import sql_text as sq

# Tables the assistant may read: the eight payments tables.
ALLOWED_TABLES: tuple[str, ...] = (
    "states",
    "banks",
    "merchant_categories",
    "users",
    "merchants",
    "cards",
    "payments",
    "disputes",
)

# Functions the assistant may not call: sleep, file access, network access and
# server control.
BLOCKED_FUNCTIONS: tuple[str, ...] = (
    "pg_sleep",
    "pg_read_file",
    "pg_read_binary_file",
    "pg_ls_dir",
    "pg_stat_file",
    "lo_import",
    "lo_export",
    "dblink",
    "dblink_connect",
    "pg_terminate_backend",
    "pg_cancel_backend",
    "pg_reload_conf",
    "set_config",
    "current_setting",
)

DEFAULT_LIMIT = 200
MAX_LIMIT = 1000


def _str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def table_refs(facts: Column, allowed: Sequence[str] = ALLOWED_TABLES) -> tuple[Column, Column]:
    """(tables, offenders): distinct referenced names less WITH names, sorted, and the
    sorted subset outside the allow-list."""
    tables = F.array_sort(F.array_except(facts["tables"], facts["with_names"]))
    offenders = F.array_sort(F.array_except(tables, _str_array([a.lower() for a in allowed])))
    return tables, offenders


def blocked_calls(masked: Column, blocked: Sequence[str] = BLOCKED_FUNCTIONS) -> Column:
    """Distinct called function names on the block-list, sorted."""
    return F.array_sort(F.array_distinct(F.array_intersect(sq.called_functions(masked), _str_array(blocked))))


def effective_limit(facts: Column, default: int = DEFAULT_LIMIT, ceiling: int = MAX_LIMIT) -> tuple[Column, Column]:
    """(declared_limit, effective_limit) of the outer LIMIT clause. A plain number counts,
    also in parentheses; an OFFSET clause may follow it."""
    arg = F.regexp_extract(F.array_join(facts["limits"], " "), r"^(?:\( )*([0-9]+)(?: \))*(?: offset .*)?(?: ;)*$", 1)
    is_int = F.coalesce(arg != "", F.lit(False))
    declared = F.when(is_int, arg.try_cast("bigint"))
    too_big = is_int & (declared.isNull() | (declared > ceiling))
    eff = F.when(too_big, F.lit(ceiling)).when(declared.isNull(), F.lit(default)).otherwise(declared)
    return declared, eff.cast("int")


def limited_sql(cleaned: Column, facts: Column, limit: Column) -> Column:
    """The cleaned text with its outer limit set to `limit`, or a LIMIT clause appended."""
    gap = r"(?:\s|--[^\n]*+(?:\n|\z)|/\*[\s\S]*?\*/)"
    # The last LIMIT of the text; its argument runs up to an OFFSET or to the end.
    pattern = r"(?is)\blimit\b(?:(?!\blimit\b|\boffset\b|--|/\*).|" + gap + r")*?(" + gap + r"*(?:\boffset\b(?:(?!\blimit\b).)*)?)\z"
    replaced = F.regexp_replace(cleaned, pattern, F.concat(F.lit("LIMIT "), limit.cast("string"), F.lit("$1")))
    appended = F.concat(cleaned, F.lit("\nLIMIT "), limit.cast("string"))
    return F.when(facts["limits"].isNotNull(), replaced).otherwise(appended)


def _verdict(masked: Column, facts: Column, offenders: Column, calls: Column) -> Column:
    """The first failing check's code, or null: empty, multiple_statements, not_select,
    select_into, table_not_allowed, blocked_function."""
    parts = F.filter(F.split(masked, ";"), lambda p: sq.trim_ws(p) != "")
    kw = sq.first_keyword(masked)
    return (
        F.when(sq.trim_ws(masked) == "", F.lit("empty"))
        .when(F.size(parts) > 1, F.lit("multiple_statements"))
        .when(~kw.isin("select", "with"), F.lit("not_select"))
        .when(facts["writes_in_with"], F.lit("not_select"))
        .when(facts["selects_into"], F.lit("select_into"))
        .when(F.size(offenders) > 0, F.lit("table_not_allowed"))
        .when(F.size(calls) > 0, F.lit("blocked_function"))
    )


def audit_frame(
    df: DataFrame,
    column: str = "candidate_sql",
    keep: Sequence[str] = (),
    allowed: Sequence[str] = ALLOWED_TABLES,
    blocked: Sequence[str] = BLOCKED_FUNCTIONS,
) -> DataFrame:
    """Add is_valid, reason, cleaned_sql and effective_limit for the SQL in `column`.

    The cleaned and masked texts are computed once, in their own projections, and
    every check reads them from there.
    """
    keep = list(dict.fromkeys([*keep, column]))
    staged = df.select(*keep, sq.clean_sql(F.col(column)).alias("cleaned_sql"))
    staged = staged.withColumn("_masked", sq.mask_sql(F.col("cleaned_sql")))
    staged = staged.withColumn("_facts", sq.statement_facts(F.col("_masked")))
    _, offenders = table_refs(F.col("_facts"), allowed)
    _, eff = effective_limit(F.col("_facts"))
    staged = staged.select(
        *keep,
        "cleaned_sql",
        "_masked",
        "_facts",
        offenders.alias("_offenders"),
        blocked_calls(F.col("_masked"), blocked).alias("_calls"),
        eff.alias("_eff"),
    )
    reason = _verdict(F.col("_masked"), F.col("_facts"), F.col("_offenders"), F.col("_calls"))
    staged = staged.withColumn("reason", reason)
    return staged.select(
        *keep,
        F.col("reason").isNull().alias("is_valid"),
        "reason",
        "cleaned_sql",
        F.when(F.col("reason").isNull(), F.col("_eff")).alias("effective_limit"),
    )


def audit_columns(
    raw: Column, allowed: Sequence[str] = ALLOWED_TABLES, blocked: Sequence[str] = BLOCKED_FUNCTIONS
) -> dict[str, Column]:
    """is_valid, reason, cleaned_sql and effective_limit as expressions of one column
    (for use inside a single projection, such as a stream's)."""
    cleaned = sq.clean_sql(raw)
    masked = sq.mask_sql(cleaned)
    facts = sq.statement_facts(masked)
    _, offenders = table_refs(facts, allowed)
    _, eff = effective_limit(facts)
    reason = _verdict(masked, facts, offenders, blocked_calls(masked, blocked))
    return {
        "is_valid": reason.isNull(),
        "reason": reason,
        "cleaned_sql": cleaned,
        "effective_limit": F.when(reason.isNull(), eff),
    }


def distinct_sql(df: DataFrame, column: str = "candidate_sql") -> DataFrame:
    """Distinct non-null SQL texts of a log."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("candidate_sql")).distinct()


def clean_sql_log(log: DataFrame) -> DataFrame:
    sqls = distinct_sql(log)
    return sqls.select("candidate_sql", sq.clean_sql(F.col("candidate_sql")).alias("cleaned_sql"))


def _masked(df: DataFrame) -> DataFrame:
    return df.withColumn("_masked", sq.mask_sql(sq.clean_sql(F.col("candidate_sql"))))


def sql_table_refs(log: DataFrame, allowed: Sequence[str] = ALLOWED_TABLES) -> DataFrame:
    m = _masked(distinct_sql(log)).withColumn("_facts", sq.statement_facts(F.col("_masked")))
    tables, offenders = table_refs(F.col("_facts"), allowed)
    return m.select("candidate_sql", tables.alias("tables"), offenders.alias("offenders"))


def blocked_function_calls(log: DataFrame, blocked: Sequence[str] = BLOCKED_FUNCTIONS) -> DataFrame:
    m = _masked(distinct_sql(log))
    return m.select("candidate_sql", blocked_calls(F.col("_masked"), blocked).alias("blocked"))


def effective_row_limit(log: DataFrame) -> DataFrame:
    m = distinct_sql(log).withColumn("_cleaned", sq.clean_sql(F.col("candidate_sql")))
    m = m.withColumn("_facts", sq.statement_facts(sq.mask_sql(F.col("_cleaned"))))
    declared, eff = effective_limit(F.col("_facts"))
    m = m.select("candidate_sql", "_cleaned", "_facts", declared.alias("declared_limit"), eff.alias("effective_limit"))
    return m.select(
        "candidate_sql",
        "declared_limit",
        "effective_limit",
        limited_sql(F.col("_cleaned"), F.col("_facts"), F.col("effective_limit")).alias("limited_sql"),
    )


def audit_sql_log(
    log: DataFrame, allowed: Sequence[str] = ALLOWED_TABLES, blocked: Sequence[str] = BLOCKED_FUNCTIONS
) -> DataFrame:
    """One verdict per distinct non-null SQL text of the log."""
    return audit_frame(distinct_sql(log), "candidate_sql", (), allowed, blocked)
