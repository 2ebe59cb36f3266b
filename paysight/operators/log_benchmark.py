"""Benchmark items for the assistant, proposed from its own log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.sql_text import clean_sql
from paysight.operators.conversation import turn_decisions, turn_records, with_epoch
from paysight.operators.sql_audit import sql_table_refs


def benchmark_items(attempts: DataFrame) -> DataFrame:
    """One row per question that stood alone and was answered or rejected: question, turns,
    expected_reject, sql_variants, gold_sql, expected_titles.

    A question stands alone in a turn without a history. expected_reject is null where its turns
    ended differently. gold_sql is the cleaned SQL if all turns succeeded with the same, else null;
    expected_titles are the tables that it reads.
    """
    first = F.row_number().over(Window.partitionBy("conv_id", "epoch").orderBy("turn")) == 1
    alone = with_epoch(turn_records(attempts)).select("conv_id", "turn", "question", first.alias("first")).where("first")
    ended = turn_decisions(attempts, 2, ["candidate_sql"]).select("conv_id", "turn", "decision.outcome", clean_sql(F.col("decision.candidate_sql")).alias("sql"))
    ended = ended.where(F.col("outcome").isin("success", "rejected") & F.col("sql").isNotNull())
    # A row for each different answer, so that a question asked very often stays small.
    answers = alone.join(ended, ["conv_id", "turn"]).groupBy("question", "outcome", "sql").agg(F.count("*").alias("n"))
    success = F.col("outcome") == "success"
    items = answers.groupBy("question").agg(
        F.sum("n").alias("turns"), F.count_if(~success).alias("rejections"), F.count_if(success).alias("sql_variants"), F.min("sql").alias("sql")
    )
    gold = F.when((F.col("rejections") == 0) & (F.col("sql_variants") == 1), F.col("sql"))
    items = items.select(
        "question", "turns", F.when(F.col("sql_variants") == 0, True).when(F.col("rejections") == 0, False).alias("expected_reject"), "sql_variants", gold.alias("gold_sql")
    )
    tables = sql_table_refs(items.select(F.col("gold_sql").alias("candidate_sql"))).select(F.col("candidate_sql").alias("gold_sql"), "tables")
    return items.join(tables, "gold_sql", "left").select(
        "question", "turns", "expected_reject", "sql_variants", "gold_sql", F.coalesce(F.array_sort("tables"), F.array().cast("array<string>")).alias("expected_titles")
    )
