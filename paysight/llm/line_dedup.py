"""Repeated and nearly repeated lines, found by keys that near lines must share.

If two lines differ by at most k edits, one of k+1 segments of the shorter line occurs
unchanged in the longer one, shifted by no more than the edits allow (Li et al., 2011). So
every short line has the hashes of its own segments as keys, and those of the few substrings
that could match a segment of a line up to k characters shorter.

Long lines may also differ in whole words, in more of them the longer they are. Two such lines
share a run of WORDS_PER_EDIT words. Each line is keyed by its passages of PASSAGE words in which no
word has a smaller hash than the first or the last one (closed syncmers; Edgar, 2021), and every
run of WORDS_PER_EDIT words holds such a passage.

Everything is built from DataFrame functions. Lines travel as hashes: keys that only one line has
are dropped first, and copies are merged before lines are compared, so a very common line is one
row. Lines that share a key are compared in full only if they have about the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.shared_tables import stored

#: Lines of fewer characters may repeat within a document, such as closing brackets or table
#: marks; they count as copies once several documents have them.
VERY_SHORT = 10

#: A line may differ in one word for every so many words beyond the first so many, up to a limit.
WORDS_PER_EDIT, MAX_WORD_EDITS = 12, 8
#: Words in a hashed passage: the most for which every run of WORDS_PER_EDIT words holds one that is a key.
PASSAGE = WORDS_PER_EDIT // 2 + 1

#: Up to this many places of lines (some 60 bytes each) are broadcast to read their texts.
BROADCAST_ROWS = 300_000


def _segment(length: Column, parts: int, i: int) -> tuple[Column, Column]:
    """(start from 0, size) of segment i of a line; the last segments take the remainder."""
    small, larger = F.floor(length / parts), length % parts
    start = small * i + F.greatest(F.lit(0), i - (parts - larger))
    return start.cast("int"), (small + F.when(F.lit(i) >= parts - larger, 1).otherwise(0)).cast("int")


def _segment_keys(line: Column, max_edits: int) -> Column:
    """Array of keys: those of the line's own max_edits + 1 segments, and of the further
    substrings that could be a segment of a shorter line.

    A key hashes the length of the shorter line, the segment's number and its text.
    """
    parts, length, keys = max_edits + 1, F.char_length(line), []
    for shorter in range(max_edits + 1):
        for i in range(parts):
            start, size = _segment(length - shorter, parts, i)
            low = max(-i, shorter - (max_edits - i))
            high = min(i, shorter + (max_edits - i))
            for shift in range(low, high + 1):
                keys.append(F.xxhash64(length - shorter, F.lit(i), F.substring(line, start + shift + 1, size)))
    return F.array(*keys)


def _word_edits(n_words: Column) -> Column:
    """In how many words a line of so many words may differ."""
    return F.greatest(F.lit(0), F.least(F.floor(n_words / WORDS_PER_EDIT) - 1, F.lit(MAX_WORD_EDITS))).cast("int")


def _keyed(docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """(key, h): the keys of all lines."""
    line, words = F.col("line"), F.col("words")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    lines = lines.select("line", (spaces + 1).alias("n_words"))
    # One edit of a character leaves longer lines a run of WORDS_PER_EDIT words.
    short = F.lit(True) if max_edits > 1 else F.col("n_words") <= 2 * WORDS_PER_EDIT + 2
    segments = lines.where(short & (F.char_length(line) >= min_length)).select(F.explode(_segment_keys(line, max_edits)).alias("key"), F.xxhash64(line).alias("h"))
    hashed = lines.where(F.col("n_words") >= 2 * WORDS_PER_EDIT)
    hashed = hashed.select(F.xxhash64(line).alias("h"), F.transform(F.split(line, " "), lambda w: F.xxhash64(w)).alias("words"))
    # A row for each place keeps the rest in compiled code, unlike functions over arrays.
    places = hashed.select("h", "words", F.explode(F.sequence(F.lit(0), F.size(words) - PASSAGE)).alias("at"))
    passage = [F.get("words", F.col("at") + i) for i in range(PASSAGE)]
    passages = places.where(F.least(*passage) == F.least(passage[0], passage[-1])).select(F.xxhash64(*passage).alias("key"), "h")
    return segments.union(passages)


def _word_bits(line: Column) -> Column:
    """128 bits, as the longs low and high: every word flips one, which its text and its number among equal words choose.

    Lines that differ in few words differ in few bits. Lines that only quote the same sentence, or are
    variants of the same line with other words changed, differ in many.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def flipped(s: Column, word: Column) -> Column:
        nth = F.when(word == s["word"], s["nth"] + 1).otherwise(0)
        at = F.pmod(F.hash(word, nth), F.lit(128))
        low = s["low"].bitwiseXOR(F.when(at < 64, F.call_function("shiftleft", one, at)).otherwise(none))
        high = s["high"].bitwiseXOR(F.when(at >= 64, F.call_function("shiftleft", one, at - 64)).otherwise(none))
        return F.struct(low.alias("low"), high.alias("high"), word.alias("word"), nth.alias("nth"))

    start = F.struct(none.alias("low"), none.alias("high"), F.lit("").alias("word"), F.lit(-1).alias("nth"))
    return F.aggregate(F.sort_array(F.split(line, " ")), start, flipped)


def edit_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Edit distance of two arrays of characters; above max_edits it is only a lower bound.

    The arrays' sizes may differ by at most max_edits. Only 2 * max_edits + 1 diagonals are
    kept, as the bits of a long (Myers, 1999; Hyyrö, 2003): bit t stands for the row that is
    max_edits - t above the column's own, and a step to the next column shifts the band.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError("max_edits must be from 0 to 30")
    # A lambda's variable is evaluated once; the two arrays would be built anew for every step.
    both = F.array(F.struct(shorter.alias("shorter"), longer.alias("longer")))
    return F.get(F.transform(both, lambda p: _banded(p["shorter"], p["longer"], max_edits)), F.lit(0))


def _banded(shorter: Column, longer: Column, max_edits: int) -> Column:
    k, mask = max_edits, F.lit((1 << (2 * max_edits + 1)) - 1)
    apart = F.size(longer) - F.size(shorter)
    zero = F.lit(0).cast("long")

    def column(s: Column, j: Column) -> Column:
        char = F.get(longer, j - 1)
        up, down = s["up"], s["down"]

        def bit(bits: Column, t: Column) -> Column:
            one = F.call_function("shiftleft", F.lit(1).cast("long"), t)
            return F.when(F.get(shorter, j - 1 - k + t) == char, bits.bitwiseOR(one)).otherwise(bits)

        # A loop, not an expression for each diagonal: wide bands would take long to plan.
        matches = F.array(F.aggregate(F.sequence(F.lit(0), F.lit(2 * k)), zero, bit))
        same = F.get(F.transform(matches, lambda m: ((m.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(m).bitwiseOR(down).bitwiseAND(mask)), F.lit(0))
        return F.struct(up.alias("up"), down.alias("down"), s["edits"].alias("edits"), same.alias("same"), j.alias("j"))

    def step(s: Column) -> Column:
        up, down, same = s["up"], s["down"], s["same"]
        right_up = down.bitwiseOR(F.bitwise_not(same.bitwiseOR(up))).bitwiseAND(mask)
        right_down = same.bitwiseAND(up)
        lower = F.shiftright(same, 1)
        # The result lies on the diagonal that is `apart` columns to the right.
        hit = F.expr("1L").bitwiseAND(F.call_function("shiftright", same, F.lit(k) - apart))
        return F.struct(
            right_down.bitwiseOR(F.bitwise_not(lower.bitwiseOR(right_up))).bitwiseAND(mask).alias("up"),
            lower.bitwiseAND(right_up).alias("down"),
            (s["edits"] + F.when(s["j"] > apart, 1 - hit).otherwise(zero)).alias("edits"),
        )

    start = F.struct(
        F.lit(((1 << (k + 1)) - 1) << k).cast("long").alias("up"), zero.alias("down"), apart.cast("long").alias("edits")
    )
    # transform over a one-element array names the intermediate column once.
    columns = F.when(F.size(longer) > 0, F.sequence(F.lit(1), F.size(longer))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(columns, start, lambda s, j: F.get(F.transform(F.array(column(s, j)), step), F.lit(0)), lambda s: s["edits"])


def _cut(docs: DataFrame) -> DataFrame:
    """(doc, body, at, line): the lines that are not blank, with their documents' ids and hashed texts."""
    # Hash the text before the explode, else it is carried along with and hashed for every line.
    cut = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("body"), F.split("text", "\n").alias("parts"))
    return cut.select("doc", "body", F.posexplode("parts").alias("at", "line")).where(F.col("line").rlike(r"\S"))


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(h, g, line): the texts of the lines that places (h, g, first) lists."""
    places = stored(places, "paired-lines")
    n = places.count()
    wanted = places.groupBy(F.col("first.doc").alias("doc1"), F.col("first.body").alias("body1")).agg(
        F.collect_list(F.struct("h", "g", F.col("first.at").alias("at"))).alias("wanted")
    )
    if n <= BROADCAST_ROWS:  # else both sides are shuffled, all texts included
        wanted = F.broadcast(wanted)
    # Only the documents that hold such lines are cut into lines.
    same = F.col("doc_id").eqNullSafe(F.col("doc1")) & (F.xxhash64("text") == F.col("body1"))
    held = docs.select("doc_id", "text").join(wanted, same).select("wanted", F.split("text", "\n").alias("lines"))
    read = held.select("lines", F.explode("wanted").alias("w")).select("w.h", "w.g", F.get("lines", F.col("w.at")).alias("line"))
    read = stored(read, "paired-line-texts")
    return read if read.count() == n else read.dropDuplicates(["h", "g"])  # rows may repeat a document


def _near(pairs: DataFrame, texts: DataFrame, max_edits: int, min_length: int, name: str) -> DataFrame:
    """(h, g) of the later line of each of the pairs (h1, g1, h2, g2, allowed) that are near."""
    a, b = (texts.select(*[F.col(c).alias(f"{c}{i}") for c in texts.columns]) for i in (1, 2))
    both = pairs.select("h1", "g1", "h2", "g2", "allowed").join(a, ["h1", "g1"]).join(b, ["h2", "g2"])
    # Verification is work, not bytes: deal the pairs out to all tasks, however few they are.
    both = both.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "h1", "h2")
    # Lines are cut into words after the joins: arrays of words take several times the room in a shuffle.
    both = both.select("*", *[F.split(f"line{i}", " ").alias(f"words{i}") for i in (1, 2)])

    def by_size(x: Column, y: Column, size) -> tuple[Column, Column]:
        return F.when(size(x) > size(y), y).otherwise(x), F.when(size(x) > size(y), x).otherwise(y)

    words, allowed = (F.col("words1"), F.col("words2")), F.col("allowed")
    # Most pairs differ only in replaced words, which a look at each place shows.
    replaced = F.size(F.filter(F.zip_with(*words, lambda x, y: x != y), lambda differs: differs))
    in_place = (F.size(words[0]) == F.size(words[1])) & (replaced <= allowed)
    # Each edit makes one word at most that the other line lacks.
    alike = (F.size(F.array_except(*words)) <= allowed) & (F.size(F.array_except(*reversed(words))) <= allowed)
    # With a character for each different word, the edits of words are those of a short text.
    different = F.array_distinct(F.concat(*words))

    def coded(known: Column) -> Column:
        return F.levenshtein(*[F.array_join(F.transform(x, lambda w: F.char(F.array_position(known, w))), "") for x in words], MAX_WORD_EDITS)

    edits = F.get(F.transform(F.array(different), coded), F.lit(0))
    few = F.size(different) < 256
    near_words = F.when(few, edits.between(F.lit(0), allowed)).otherwise(edit_distance(*by_size(*words, F.size), MAX_WORD_EDITS) <= allowed)
    reworded = (allowed > 0) & (in_place | (alike & near_words))

    shorter, longer = by_size(F.col("line1"), F.col("line2"), F.char_length)
    compared = (F.char_length(shorter) >= min_length) & (F.char_length(longer) - F.char_length(shorter) <= max_edits)
    edited = compared & (F.levenshtein(shorter, longer, max_edits) >= 0)
    return stored(both.where(reworded | edited).select(F.col("h2").alias("h"), F.col("g2").alias("g")).distinct(), name)


def _near_earlier(docs: DataFrame, kinds: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """(h, g) of the lines that an earlier line differs from in at most max_edits edits, or in few words.

    A line is first compared with one other: of the earliest lines with each of its keys, that
    with which it shares most. Lines that are not near it are compared in the same way with one of
    all earlier lines, and only what is left with every one. So variants of one line cost little.
    """
    of_key = Window.partitionBy("key")
    shared = _keyed(docs, max_edits, min_length).select("*", F.min("h").over(of_key).alias("low"), F.max("h").over(of_key).alias("high"))
    shared = stored(shared.where("low <> high").drop("low", "high").distinct(), "shared-line-keys")
    hits = stored(shared.join(kinds.select("h", "g", "first"), "h"), "lines-with-shared-keys")
    texts = _texts(docs, hits.select("h", "g", "first").distinct())
    counted = texts.select("h", "g", F.size(F.split("line", " ")).alias("n_words"), _word_bits(F.col("line")).alias("bits"))
    counted = stored(counted.select("h", "g", "n_words", "bits.low", "bits.high"), "counted-words")
    hits = stored(hits.join(counted, ["h", "g"]), "lines-with-counted-words")

    n_words = F.col("n_words1"), F.col("n_words2")
    allowed = _word_edits(F.least(*n_words))
    # An edit of a word changes two bits at most, one of a character three.
    apart = [F.bit_count(F.col(f"{name}1").bitwiseXOR(F.col(f"{name}2"))) for name in ("low", "high")]
    alike = apart[0] + apart[1] <= F.greatest(2 * allowed, F.lit(3 * max_edits))
    possible = (
        (F.col("first1") < F.col("first2"))
        & (F.abs(n_words[0] - n_words[1]) <= F.greatest(allowed, F.lit(max_edits)))
        & alike
    )

    def sharing(met: DataFrame, name: str) -> DataFrame:
        """The different pairs that may be near, with the number of keys that they share."""
        return stored(met.where(possible).groupBy("h1", "g1", "h2", "g2", allowed.alias("allowed")).agg(F.count(F.lit(1)).alias("keys")), name)

    def closest(pairs: DataFrame) -> DataFrame:
        """Of each later line's pairs the one that shares most keys."""
        best = pairs.groupBy("h2", "g2").agg(F.max(F.struct("keys", "h1", "g1", "allowed")).alias("b"))
        return stored(best.select("h2", "g2", "b.*"), "closest-lines")

    def without(lines: DataFrame, found: DataFrame) -> DataFrame:
        return lines.join(found.select(F.col("h").alias("h2"), F.col("g").alias("g2")), ["h2", "g2"], "left_anti")

    columns = ["h", "g", "first", "n_words", "low", "high"]
    later = hits.select("key", *[F.col(c).alias(f"{c}2") for c in columns])
    earliest = hits.groupBy("key").agg(F.min(F.struct("first", "h", "g", "n_words", "low", "high")).alias("e"))
    earliest = earliest.select("key", *[F.col(f"e.{c}").alias(f"{c}1") for c in columns])
    first = closest(sharing(later.join(earliest, "key"), "pairs-with-the-earliest"))
    found = _near(first, texts, max_edits, min_length, "lines-near-the-earliest")
    others = hits.select("key", *[F.col(c).alias(f"{c}1") for c in columns])
    pairs = sharing(without(later, found).join(others, "key"), "pairs-with-another")
    more = _near(closest(pairs), texts, max_edits, min_length, "lines-near-the-closest")
    rest = _near(without(pairs, more), texts, max_edits, min_length, "lines-near-another")
    return found.union(more).union(rest)


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1, min_length: int = 30) -> DataFrame:
    """docs with repeated lines taken out of text, and the new columns n_lines, n_copies, n_near.

    The first occurrence of a line stays, by doc_id and then by place in the text. Later
    copies go (n_copies), and so does every occurrence of a line that differs by at most
    max_edits edits from a line whose first occurrence is earlier (n_near). Copies go however
    short the line is, but one of fewer than VERY_SHORT characters has to occur in several
    documents for that, and blank lines always stay. A long line is near an earlier one also
    if whole words were replaced, added or dropped: one for every WORDS_PER_EDIT words of the
    shorter line beyond the first WORDS_PER_EDIT, and at most MAX_WORD_EDITS. Only lines of min_length characters or more are compared for edits:
    shorter ones are too short to tell repetition from chance.

    A null text stays null. Rows that repeat both doc_id and text count as one document. All
    other columns are kept; columns named like the new ones are replaced.
    """
    if min_length < 2 * (max_edits + 1):
        raise ValueError("min_length must leave every segment two characters")
    base = docs.drop("n_lines", "n_copies", "n_near")
    place = F.struct("doc", "body", "at")
    line = F.col("line")
    lines = _cut(base).select(
        place.alias("place"), F.xxhash64(line).alias("h"), F.hash(line).alias("g"), (F.char_length(line) < VERY_SHORT).alias("tiny")
    )
    lines = stored(lines, "line-hashes")
    kinds = lines.groupBy("h", "g").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.max("tiny").alias("tiny"))
    kinds = stored(kinds, "distinct-lines")
    near = _near_earlier(base, kinds, max_edits, min_length).withColumn("near", F.lit(True))
    one_document = F.col("first.doc").eqNullSafe(F.col("last.doc")) & (F.col("first.body") == F.col("last.body"))
    copied = (F.col("first") != F.col("last")) & ~(F.col("tiny") & one_document)
    repeated = kinds.join(near, ["h", "g"], "left").where(F.col("near") | copied)
    found = lines.select("place", "h", "g").join(repeated.select("h", "g", "first", "near"), ["h", "g"])
    gone = found.where("near or place <> first").groupBy("place.doc", "place.body").agg(
        F.collect_set("place.at").alias("gone"), F.count(F.when(F.col("near"), 1)).alias("n_near")
    )
    gone = gone.select(F.col("doc").alias("gone_doc"), F.col("body").alias("gone_body"), "gone", F.col("n_near").alias("gone_near"))
    same = base["doc_id"].eqNullSafe(gone["gone_doc"]) & (F.xxhash64(base["text"]) == gone["gone_body"])
    # Columns are named through their tables: docs may have any further ones.
    text, positions, near_count = base["text"], gone["gone"], F.coalesce(gone["gone_near"], F.lit(0))
    parts = F.split(text, "\n")

    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As a lambda's variable the text is split once, not anew for every line.
    rest = F.when(positions.isNull(), text).otherwise(F.get(F.transform(F.array(parts), remaining), F.lit(0)))
    return base.join(gone, same, "left").select(
        *[rest.alias(c) if c == "text" else base[c] for c in base.columns],
        F.when(text.isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
        (F.when(positions.isNull(), 0).otherwise(F.size(positions)) - near_count).alias("n_copies"),
        near_count.alias("n_near"),
    )
