"""Mixing of sources to target weights that change during training.

Every source has a schedule: its weight as a piecewise linear function of training time, from 0
to 1. The integral of the schedule is the source's share of the mix, and the integral up to a time
is the share of its tokens that training has asked for by then. A source's documents lie one after
another in an order drawn by hash; inverting the integral turns the words before a document into
the time at which it is due. Sorting all documents by that time gives the order of training.

Everything is built from DataFrame functions. Running sums take two levels, over hash ranges and
within one, so that a source may hold any share of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.shared_tables import stored

WORD = r"[^ \t-\r]+"
KNOTS = "array<struct<time:double,weight:double>>"


def _key(source: str = "source") -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _from_start_to_end(knots: Column) -> Column:
    """Knots by time, with the first and last weight carried on to times 0 and 1."""
    inside = F.array_sort(F.filter(knots, lambda k: k["time"].between(0, 1)))
    ends = [F.array(F.struct(F.lit(t).alias("time"), F.element_at(inside, at)["weight"].alias("weight"))) for t, at in ((0.0, 1), (1.0, -1))]
    return F.when(F.size(inside) > 0, F.concat(ends[0], inside, ends[1]).cast(KNOTS))


def _areas(knots: Column) -> Column:
    """The schedule's integral up to each knot."""

    def further(areas: Column, i: Column) -> Column:
        a, b = F.get(knots, i - 1), F.get(knots, i)
        return F.concat(areas, F.array(F.element_at(areas, -1) + (b["time"] - a["time"]) * (a["weight"] + b["weight"]) / 2))

    return F.aggregate(F.sequence(F.lit(1), F.size(knots) - 1), F.array(F.lit(0.0)), further)


def _time_at(area: Column) -> Column:
    """The time at which the integral of the row's schedule (knots, areas) reaches area."""
    at = F.least(F.size(F.filter("areas", lambda a: a <= area)), F.size("areas") - 1)
    a, b, rest = F.get("knots", at - 1), F.get("knots", at), F.greatest(area - F.get("areas", at - 1), F.lit(0.0))
    slope = F.try_divide(b["weight"] - a["weight"], b["time"] - a["time"])
    root = F.sqrt(F.greatest(a["weight"] * a["weight"] + 2 * slope * rest, F.lit(0.0)))
    return a["time"] + F.coalesce(F.try_divide(2 * rest, a["weight"] + root), F.lit(0.0))


def source_targets(sizes: DataFrame, schedules: DataFrame, max_repeats: int) -> DataFrame:
    """(key, source_size, target, knots, areas) from sizes (key, source_size) and schedules.

    The words of all sources are shared out in proportion to the schedules' integrals. A target
    stops at max_repeats times its source's size, and the others share what is left in the same way.
    """
    knots = schedules.select(_key().alias("key"), _from_start_to_end(F.col("schedule")).alias("knots")).dropDuplicates(["key"])
    known = sizes.join(knots.withColumn("areas", _areas(F.col("knots"))), "key", "left")
    share, room = F.coalesce(F.element_at("areas", -1), F.lit(0.0)), F.col("source_size") * max_repeats
    known = known.withColumns({"share": share, "room": room, "full_at": F.try_divide(room, share)})
    # One row for each source. By the level at which they are full, the full sources come first;
    # the level is the highest of those that follow from any number of full ones.
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), "key")
    full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.when(F.col("share") > 0, (F.sum("source_size").over(everything) - full) / others)
    known = known.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("room").cast("double"), F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)))
    return known.select("key", "source_size", target.alias("target"), "knots", "areas")


def mix_documents(docs: DataFrame, schedules: DataFrame, max_repeats: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of docs (doc_id, text, source), in the order of training.

    schedules has a row (source, schedule) for each source; schedule is an array of
    struct<time, weight> with times from 0 to 1 and weights of 0 or more. Columns: doc_id, source,
    the columns named in keep, size (words of the text), source_size, target (words that the mix
    takes from the source), taken (words that it takes from the document, repeats counted),
    positions (when each copy of the document is due, from 0 to 1) and position (the first).

    Each source gives its target to the word: every document is taken equally often, then those
    first in hash order once more, and the last copy may be cut. Documents that are not taken come
    last; their position is null. A null text has size 0, and so has one without words; both are
    never taken. A null source is a source like any other, and one without a schedule has weight 0.
    Repeated rows are documents of their own. The order depends on doc_id and text alone, so reruns
    agree. Other columns are ignored.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", *keep, _key().alias("key"), n_words.alias("size"), F.xxhash64("doc_id", "text").alias("h"))
    sized = stored(sized, "document-sizes")
    # As many hash ranges as documents in one, to the nearest power of two.
    bits = max(1, round(math.log2(max(2, sized.count())) / 2))
    part = F.shiftrightunsigned("h", 64 - bits)
    sized = sized.withColumn("part", part)
    targets = source_targets(sized.groupBy("key").agg(F.sum("size").alias("source_size")), schedules, max_repeats)
    parts = sized.groupBy("key", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0))).join(targets, "key")

    within = Window.partitionBy("key", "part").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(parts, ["key", "part"]).withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: i * F.col("source_size") + F.col("start"))
    quota = F.round("target").cast("long")
    due = F.when(F.col("size") > 0, F.filter(starts, lambda s: s < quota)).otherwise(F.array().cast("array<bigint>"))
    placed = placed.withColumn("due", due)
    taken = F.aggregate("due", F.lit(0).cast("long"), lambda n, s: n + F.least(quota - s, F.col("size")))
    positions = F.transform("due", lambda s: _time_at(s / F.greatest("target", F.lit(1.0)) * F.element_at("areas", -1)))
    placed = placed.select("doc_id", "source", *keep, "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"), "h")
    placed = placed.withColumn("position", F.get("positions", F.lit(0)))
    later = 1 + F.shiftrightunsigned("h", 11) / float(1 << 53)  # spreads the rest over all tasks of the sort
    return placed.orderBy(F.coalesce("position", later), "h").drop("h")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each copy to train on, in order: the columns of mixed, with position (of this copy),
    repeat (from 0) and words (how many to take from its start), without positions."""
    others = [c for c in mixed.columns if c not in ("position", "positions")]
    copies = mixed.select(*others, F.posexplode("positions").alias("repeat", "position"))
    words = F.least(F.col("size"), F.col("taken") - F.col("repeat") * F.col("size"))
    return copies.withColumn("words", words).orderBy("position", "doc_id", "repeat")
