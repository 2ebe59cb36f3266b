"""Prompt and digest assembly for the assistant's model steps.

sql_prompts builds, for every logged attempt, the text a SQL-generation model would
receive: the retrieved context blocks in rank order, the numbered history of the
turn (or a none marker), the question, and on a retry the previous attempt's error.
result_digests renders each answered item's result set for the explanation step.
Both assemble text with ordered string aggregation over keyed groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.operators import conversation as C
from paysight.operators import retrieval as V
from paysight.sources.tables import copies_removed


def _ordered_text(pos: Column, text: Column, sep: str) -> Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(pos.alias("p"), text.alias("t")))), lambda x: x["t"]), sep)


def context_blocks(texts: DataFrame, index: DataFrame, k: int = 8) -> DataFrame:
    """(retrieval_text, context): the top-k documents for each distinct retrieval text,
    each as a block headed by its rank, type and title."""
    queries = V.sparse_embed(texts.select("retrieval_text").distinct(), "retrieval_text", "retrieval_text")
    hits = V.top_k(queries, "retrieval_text", index, k)
    hits = hits.join(index.select("title", "content"), "title", "left")
    block = F.concat(
        F.lit("["), F.col("rank").cast("string"), F.lit("] "), F.col("doc_type"), F.lit(": "), F.col("title"),
        F.lit("\n"), F.coalesce(F.col("content"), F.col("preview")),
    )
    return hits.groupBy("retrieval_text").agg(_ordered_text(F.col("rank"), block, "\n\n").alias("context"))


def history_text(history: Column) -> Column:
    """Numbered earlier turns of a history array, or 'none'."""
    items = F.transform(
        history,
        lambda x, i: F.concat((i + 1).cast("string"), F.lit(". Q: "), x["question"], F.lit("\n   SQL: "), x["sql"]),
    )
    return F.when(F.size(history) == 0, F.lit("none")).otherwise(F.array_join(items, "\n"))


def sql_prompts(attempts: DataFrame, index: DataFrame, k: int = 8) -> DataFrame:
    """One prompt per distinct (conv_id, turn, attempt)."""
    turns = C.turn_context(attempts).select("conv_id", "turn", "retrieval_text", history_text(F.col("history")).alias("history"))
    turns = turns.join(context_blocks(turns, index, k), "retrieval_text", "left")
    a = C.unique_attempts(attempts, ["question", "execution_error", "validation_error", "failure_reason"])
    w = Window.partitionBy("conv_id", "turn").orderBy("attempt")
    prev_error = F.lag(F.coalesce("execution_error", "validation_error", "failure_reason")).over(w)
    a = a.select("conv_id", "turn", "attempt", "question", prev_error.alias("feedback"))
    j = a.join(turns.select("conv_id", "turn", "context", "history"), ["conv_id", "turn"], "left")
    prompt = F.concat_ws(
        "\n\n",
        F.concat(F.lit("CONTEXT:\n"), F.coalesce("context", F.lit("none"))),
        F.concat(F.lit("HISTORY:\n"), F.coalesce("history", F.lit("none"))),
        F.concat(F.lit("QUESTION: "), F.col("question")),
        F.when(F.col("attempt") > 0, F.concat(F.lit("FEEDBACK: the previous attempt failed: "), F.coalesce("feedback", F.lit("unknown error")))),
    )
    return j.select("conv_id", "turn", "attempt", prompt.alias("prompt"))


def result_digests(eval_results: DataFrame, result_cells: DataFrame, n_rows: int = 10, side: str = "agent") -> DataFrame:
    """Per answered run item: question, SQL, column names, row count and the first
    `n_rows` rows rendered as text (only those rows are gathered per item)."""
    cells = result_cells.where(F.col("side") == side)
    shape = cells.groupBy("label", "item_id").agg(
        F.count_distinct("row_no").alias("row_count"),
        F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("col_pos", "col_name"))), lambda x: x["col_name"]), ", ").alias("columns"),
    )
    first = cells.where(F.col("row_no") < n_rows)
    rows = first.groupBy("label", "item_id", "row_no").agg(
        _ordered_text(F.col("col_pos"), F.coalesce(F.col("value"), F.lit("NULL")), " | ").alias("line")
    )
    preview = rows.groupBy("label", "item_id").agg(_ordered_text(F.col("row_no"), F.col("line"), "\n").alias("preview"))
    items = copies_removed(eval_results.select("label", "item_id", "question", F.col("agent_sql").alias("sql"), "agent_rejected"))
    # An answer without rows has no cells; an unanswered item is rejected or has no verdict.
    out = items.join(shape, ["label", "item_id"], "left").where("row_count is not null or not agent_rejected")
    out = out.withColumn("row_count", F.coalesce("row_count", F.lit(0).cast("long"))).join(preview, ["label", "item_id"], "left")
    digest = F.concat_ws(
        "\n",
        F.concat(F.lit("QUESTION: "), F.col("question")),
        F.concat(F.lit("SQL: "), F.coalesce("sql", F.lit(""))),
        F.concat(F.lit("COLUMNS: "), F.coalesce("columns", F.lit(""))),
        F.concat(F.lit("ROWS: "), F.col("row_count").cast("string")),
        F.concat(F.lit("FIRST ROWS:\n"), F.coalesce("preview", F.lit(""))),
    )
    return out.select("label", "item_id", "question", "sql", "columns", "row_count", "preview", digest.alias("digest"))
