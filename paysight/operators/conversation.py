"""Conversation jobs over the assistant's attempt log.

A turn is a distinct (conv_id, turn); its record comes from its highest attempt.
A turn's history is the earlier turns of its conversation back to the latest reset
at or before it. Resets are numbered by a running count per conversation (the
epoch), so every history window is partitioned by (conv_id, epoch) and ordered by
turn; no conversation is ever collected outside a window frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.order_statistics import percentile_95
from paysight.functions.rounding import percent_half_up
from paysight.sources.tables import copies_removed

ATTEMPT_KEYS = ["conv_id", "turn", "attempt"]

# Follow-up cues, matched in the lower-cased question.
FOLLOWUP_CUES: tuple[str, ...] = ("now ", "only ", "just ", "restrict")

# Follow-up lexicon in priority order: keyword -> (column, value).
FOLLOWUP_LEXICON: tuple[tuple[str, str, str], ...] = (
    ("upi", "transaction_type", "UPI"),
    ("card", "transaction_type", "CARD"),
    ("neft", "transaction_type", "NEFT"),
    ("imps", "transaction_type", "IMPS"),
    ("essential", "category_group", "Essential"),
    ("discretionary", "category_group", "Discretionary"),
    ("open", "status", "OPEN"),
    ("resolved", "status", "RESOLVED"),
    ("rejected", "status", "REJECTED"),
    ("kestrel", "state_code", "KS"),
)


RECORD_COLUMNS = [
    "question",
    "reset_before",
    "candidate_sql",
    "validation_error",
    "execution_error",
    "failure_reason",
    "row_count",
    "explanation",
]


def unique_attempts(attempts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows sharing (conv_id, turn, attempt) are copies; keep one, with `columns`
    (default: the columns of a turn record) so the scan reads only those."""
    cols = RECORD_COLUMNS if columns is None else columns
    return copies_removed(attempts.select(*ATTEMPT_KEYS, *[c for c in cols if c not in ATTEMPT_KEYS]))


def turn_records(attempts: DataFrame) -> DataFrame:
    """One row per turn from its highest attempt: question, sql ('' when null),
    row_count (0 when the attempt failed), explanation, and the reset flag."""
    a = unique_attempts(attempts)
    failed = (
        F.col("validation_error").isNotNull() | F.col("execution_error").isNotNull() | F.col("failure_reason").isNotNull()
    )
    rec = F.struct(
        F.col("question").alias("question"),
        F.coalesce(F.col("candidate_sql"), F.lit("")).alias("sql"),
        F.when(failed, F.lit(0).cast("long")).otherwise(F.col("row_count")).alias("row_count"),
        F.col("explanation").alias("explanation"),
        F.col("reset_before").alias("reset_before"),
    )
    return a.groupBy("conv_id", "turn").agg(F.max_by(rec, F.col("attempt")).alias("r")).select("conv_id", "turn", "r.*")


def with_epoch(turns: DataFrame) -> DataFrame:
    """Number the resets of each conversation: turns of one epoch share a history."""
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.withColumn("epoch", F.sum(F.col("reset_before").cast("int")).over(w))


def _history_window(lo: int | None) -> Window:
    start = Window.unboundedPreceding if lo is None else lo
    return Window.partitionBy("conv_id", "epoch").orderBy("turn").rowsBetween(start, -1)


def retrieval_text(attempts: DataFrame, lookback: int = 2) -> DataFrame:
    """The questions of at most `lookback` latest history turns, then the turn's own,
    joined by single spaces."""
    t = with_epoch(turn_records(attempts))
    w = Window.partitionBy("conv_id", "epoch").orderBy("turn").rowsBetween(-lookback, Window.currentRow)
    return t.select("conv_id", "turn", F.array_join(F.collect_list("question").over(w), " ").alias("retrieval_text"))


def turn_history(attempts: DataFrame) -> DataFrame:
    """Every turn with the ordered records of its history turns (empty after a reset).

    Records are collected as structs so that null fields keep their place.
    """
    t = with_epoch(turn_records(attempts))
    recs = F.collect_list(F.struct("question", "sql", "row_count", "explanation")).over(_history_window(None))
    t = t.select("conv_id", "turn", recs.alias("_h"))
    return t.select(
        "conv_id",
        "turn",
        F.transform("_h", lambda r: r["question"]).alias("prior_questions"),
        F.transform("_h", lambda r: r["sql"]).alias("prior_sql"),
        F.transform("_h", lambda r: r["row_count"]).alias("prior_row_counts"),
        F.transform("_h", lambda r: r["explanation"]).alias("prior_explanations"),
    )


def turn_context(attempts: DataFrame, lookback: int = 2) -> DataFrame:
    """Turn records with both their retrieval text and their history records, from a
    single de-duplication and one sort per conversation."""
    t = with_epoch(turn_records(attempts))
    recent = Window.partitionBy("conv_id", "epoch").orderBy("turn").rowsBetween(-lookback, Window.currentRow)
    return t.select(
        "conv_id",
        "turn",
        "question",
        F.array_join(F.collect_list("question").over(recent), " ").alias("retrieval_text"),
        F.collect_list(F.struct("question", "sql", "row_count", "explanation")).over(_history_window(None)).alias("history"),
    )


def _first_match(text: Column, lexicon: Sequence[tuple[str, str, str]]) -> Column:
    """The first lexicon entry (in priority order) whose keyword the text contains."""
    out = F.lit(None).cast("struct<narrow_column:string,narrow_value:string>")
    for keyword, column, value in reversed(list(lexicon)):
        hit = F.struct(F.lit(column).alias("narrow_column"), F.lit(value).alias("narrow_value"))
        out = F.when(text.contains(keyword), hit).otherwise(out)
    return out


def followup_tags(
    attempts: DataFrame,
    cues: Sequence[str] = FOLLOWUP_CUES,
    lexicon: Sequence[tuple[str, str, str]] = FOLLOWUP_LEXICON,
) -> DataFrame:
    """Follow-up turns with the one filter they ask for and the previous turn's SQL."""
    t = with_epoch(turn_records(attempts))
    w = Window.partitionBy("conv_id", "epoch").orderBy("turn")
    t = t.withColumn("_prev_sql", F.lag("sql").over(w)).withColumn("_has_history", F.row_number().over(w) > 1)
    q = F.lower(F.col("question"))
    is_cue = F.lit(False)
    for cue in cues:
        is_cue = is_cue | q.contains(cue)
    tagged = t.where(F.col("_has_history") & is_cue).withColumn("_m", _first_match(q, lexicon))
    return tagged.where(F.col("_m").isNotNull()).select(
        "conv_id", "turn", "_m.narrow_column", "_m.narrow_value", F.col("_prev_sql").alias("previous_sql")
    )


def turn_decisions(attempts: DataFrame, max_retries: int = 2, columns: Sequence[str] = (), *totals: Column) -> DataFrame:
    """Per turn, in the struct `decision`, the first terminal attempt: outcome, attempt number,
    reason, row count and the attempt's `columns`; null when no attempt ended the turn.
    `totals` are aggregates over all attempts of the turn.

    failure_reason: hard_failure; validation_error: rejected; execution_error:
    execution_failure once the attempt number reaches max_retries (earlier ones are
    retried); otherwise success.
    """
    a = unique_attempts(attempts, ["failure_reason", "validation_error", "execution_error", "row_count", *columns])
    outcome = (
        F.when(F.col("failure_reason").isNotNull(), F.lit("hard_failure"))
        .when(F.col("validation_error").isNotNull(), F.lit("rejected"))
        .when(F.col("execution_error").isNotNull(), F.when(F.col("attempt") >= max_retries, F.lit("execution_failure")))
        .otherwise(F.lit("success"))
    )
    a = a.withColumn("_outcome", outcome)
    rec = F.struct(
        F.col("_outcome").alias("outcome"),
        F.col("attempt").alias("retry_count"),
        F.coalesce("failure_reason", "execution_error", "validation_error").alias("reason"),
        F.when(F.col("_outcome") == "success", F.col("row_count")).alias("row_count"),
        *columns,
    )
    ended = F.col("_outcome").isNotNull()
    return a.groupBy("conv_id", "turn").agg(
        F.min_by(F.when(ended, rec), F.when(ended, F.col("attempt"))).alias("decision"), *totals
    )


def turn_outcomes(attempts: DataFrame, max_retries: int = 2) -> DataFrame:
    """The first terminal attempt of each turn decides its outcome."""
    return turn_decisions(attempts, max_retries).select(
        "conv_id",
        "turn",
        F.col("decision.outcome").alias("outcome"),
        F.col("decision.retry_count").cast("int").alias("retry_count"),
        F.col("decision.reason").alias("reason"),
        F.col("decision.row_count").cast("long").alias("row_count"),
    )


def answering_sql(attempts: DataFrame) -> DataFrame:
    """The SQL (conv_id, turn, candidate_sql) that answered each successful turn."""
    d = turn_decisions(attempts, 2, ["candidate_sql"]).where(F.col("decision.outcome") == "success")
    return d.select("conv_id", "turn", "decision.candidate_sql").where(F.col("candidate_sql").isNotNull())


def daily_report(attempts: DataFrame, max_retries: int = 2) -> DataFrame:
    """Per calendar day: conversations, turns, outcomes, retried turns, success rate and the
    95th percentile of turn latency. A turn belongs to the day of its earliest attempt."""
    turns = turn_decisions(
        attempts, max_retries, ["attempt_ts", "latency_ms"],
        F.to_date(F.min("attempt_ts")).alias("day"), F.sum("latency_ms").alias("latency"),
    )
    outcome = F.col("decision.outcome")
    # Counting per conversation first makes the distinct count of conversations a plain count.
    per_conversation = turns.groupBy("day", "conv_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_if(outcome == "success").alias("succeeded"),
        F.count_if(outcome == "rejected").alias("rejected"),
        F.count_if(outcome == "hard_failure").alias("hard_failures"),
        F.count_if(outcome == "execution_failure").alias("execution_failures"),
        F.count_if(F.col("decision.retry_count") > 0).alias("retried"),
    )
    counts = ["turns", "succeeded", "rejected", "hard_failures", "execution_failures", "retried"]
    days = per_conversation.groupBy("day").agg(F.count(F.lit(1)).alias("conversations"), *[F.sum(c).alias(c) for c in counts])
    return days.join(percentile_95(turns, "day", "latency"), "day", "left").select(
        "day", "conversations", *counts,
        percent_half_up(F.col("succeeded"), F.col("turns"), 2).alias("success_rate_pct"), F.col("p95").alias("p95_latency_ms"),
    ).orderBy("day")
