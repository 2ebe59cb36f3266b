"""Structured Streaming jobs over the attempt log as it arrives.

Both jobs read attempt rows from a file source (files are taken in arrival order),
write to a Parquet sink with a checkpoint, and can be stopped and restarted from
that checkpoint without losing or doubling output: the file sink commits each
micro-batch exactly once, and all cross-batch memory lives in the state store.

- audit: one verdict per distinct (conv_id, turn, attempt); repeated rows are
  dropped by streaming de-duplication on that key, so copies arriving in different
  batches count once. No watermark bounds that state, so late rows are never lost.
- turn history: per-conversation state (applyInPandasWithState) holds the
  conversation's attempt records; each batch re-derives the histories of the turns
  at or after the earliest turn it touched and emits them with a version number.
  The current history of a turn is its highest version (history_view).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from paysight.operators.sql_audit import audit_frame
from paysight.sources.schemas import OTHER_SCHEMAS

ATTEMPTS_SCHEMA = OTHER_SCHEMAS["agent_attempts"]

AUDIT_COLUMNS = ["conv_id", "turn", "attempt", "is_valid", "reason", "effective_limit"]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("prior_questions", T.ArrayType(T.StringType())),
        T.StructField("prior_sql", T.ArrayType(T.StringType())),
        T.StructField("prior_row_counts", T.ArrayType(T.LongType())),
        T.StructField("prior_explanations", T.ArrayType(T.StringType())),
        T.StructField("version", T.LongType()),
    ]
)

_STATE_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("records", T.StringType())])

_RECORD_FIELDS = (
    "turn",
    "attempt",
    "question",
    "reset_before",
    "candidate_sql",
    "validation_error",
    "execution_error",
    "failure_reason",
    "row_count",
    "explanation",
)


def read_attempt_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """Attempt rows from the Parquet files arriving in folder `source` (optionally only
    files whose name matches `file_pattern`)."""
    reader = spark.readStream.schema(ATTEMPTS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _run(df: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    query = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_sql_audit(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Audit candidate SQL as attempts arrive; returns the sink's contents when the
    available input has been processed."""
    stream = read_attempt_stream(spark, source, files_per_batch, file_pattern)
    stream = stream.where(F.col("candidate_sql").isNotNull()).dropDuplicates(["conv_id", "turn", "attempt"])
    verdicts = audit_frame(stream, "candidate_sql", ["conv_id", "turn", "attempt"]).select(*AUDIT_COLUMNS)
    _run(verdicts, sink, checkpoint)
    return spark.read.parquet(sink).select(*AUDIT_COLUMNS)


def _histories(conv_id: int, records: dict, from_turn: int) -> pd.DataFrame:
    """Histories of the turns at or after `from_turn`, from all records of one conversation."""
    last: dict[int, dict] = {}
    for rec in records.values():
        t = rec["turn"]
        if t not in last or rec["attempt"] > last[t]["attempt"]:
            last[t] = rec
    rows = []
    hist: list[tuple] = []
    for t in sorted(last):
        rec = last[t]
        if rec["reset_before"]:
            hist = []
        if t >= from_turn:
            rows.append(
                (conv_id, t, [h[0] for h in hist], [h[1] for h in hist], [h[2] for h in hist], [h[3] for h in hist])
            )
        failed = any(rec[k] is not None for k in ("validation_error", "execution_error", "failure_reason"))
        sql = rec["candidate_sql"] if rec["candidate_sql"] is not None else ""
        hist.append((rec["question"], sql, 0 if failed else rec["row_count"], rec["explanation"]))
    return pd.DataFrame(
        rows, columns=["conv_id", "turn", "prior_questions", "prior_sql", "prior_row_counts", "prior_explanations"]
    )


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _update_conversation(key, batches, state):
    conv_id = int(key[0])
    if state.exists:
        version, blob = state.get
        records = json.loads(blob)
    else:
        version, records = 0, {}
    new_turns = []
    for pdf in batches:
        for row in pdf[list(_RECORD_FIELDS)].itertuples(index=False):
            rec = {f: _clean(v) for f, v in zip(_RECORD_FIELDS, row)}
            rec["turn"], rec["attempt"] = int(rec["turn"]), int(rec["attempt"])
            records[f"{rec['turn']}:{rec['attempt']}"] = rec
            new_turns.append(rec["turn"])
    if not new_turns:
        return
    version += 1
    state.update((version, json.dumps(records)))
    out = _histories(conv_id, records, min(new_turns))
    out["version"] = version
    yield out


def stream_turn_history(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Keep per-conversation histories as attempts arrive; returns the current history
    of every turn once the available input has been processed."""
    stream = read_attempt_stream(spark, source, files_per_batch, file_pattern)
    updates = stream.groupBy("conv_id").applyInPandasWithState(
        _update_conversation,
        outputStructType=HISTORY_SCHEMA,
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    _run(updates, sink, checkpoint)
    return history_view(spark.read.parquet(sink))


def history_view(versions: DataFrame) -> DataFrame:
    """The latest emitted history of each turn."""
    latest = versions.groupBy("conv_id", "turn").agg(
        F.max_by(F.struct("prior_questions", "prior_sql", "prior_row_counts", "prior_explanations"), "version").alias("h")
    )
    return latest.select("conv_id", "turn", "h.*")
