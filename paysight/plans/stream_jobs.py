"""Streaming jobs over the attempt log and the payments, run to completion over the available input.

Each job takes (spark, data_dir). Its sink and checkpoint live in a fresh folder
under the session's shared checkpoint folder; restarting a job's stream with the
same folders resumes from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysight.session import work_dir
from paysight.streaming import attempt_streams as S
from paysight.streaming.payment_streams import update_daily_metrics


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{work_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/sink", f"{base}/checkpoint"


def _table(data_dir: str, name: str = "agent_attempts") -> str:
    """The stored table as a pattern: it may be one file or a folder of files, and a file
    source takes a single file only by a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit verdicts per attempt, produced by a stream over the attempt log."""
    sink, ckpt = _folders(spark, "sql_audit")
    return S.stream_sql_audit(spark, _table(data_dir), sink, ckpt)


def stream_turn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn histories kept per conversation by a stream over the attempt log."""
    sink, ckpt = _folders(spark, "turn_history")
    return S.stream_turn_history(spark, _table(data_dir), sink, ckpt)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payment metrics per state and rail, kept by a stream over payments and disputes."""
    store, ckpt = _folders(spark, "daily_metrics")
    return update_daily_metrics(spark, _table(data_dir, "payments"), _table(data_dir, "disputes"), store, ckpt)


STREAM_DAILY_METRICS_SQL = (
    "WITH p AS (SELECT DISTINCT transaction_id, transaction_ts::DATE AS day, state_code, transaction_type, status, amount FROM payments), "
    "d AS (SELECT transaction_id, count(*) AS n FROM disputes GROUP BY transaction_id) "
    "SELECT day, state_code, transaction_type, count(*) AS volume, count(*) FILTER (WHERE status = 'SUCCESS') AS success_count, "
    "coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0)::DECIMAL(22,2) AS gmv, coalesce(sum(n), 0)::BIGINT AS dispute_count "
    "FROM p LEFT JOIN d USING (transaction_id) GROUP BY day, state_code, transaction_type"
)
