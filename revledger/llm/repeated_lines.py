"""Repeated lines: drop every line that an earlier line equals or, if long, differs from by one edit.

An edit inserts, deletes or replaces one character. In a short line that may be
all that matters (a year, a price, a list item), so lines of fewer than
``edited_from`` characters only repeat their equals. Two lines within one edit
have a half in common, character for character, and what is left of them is
equal once a character is deleted from one or both (the deletion
neighbourhood). So

1. lines meet by their halves, which leaves out all lines that no other line
   of about their length could match;
2. the others emit a hashed key for their remaining part and for each variant
   of it with one character deleted, as far as a line of the length that such a
   key leads to is there, and equal keys are joined;
3. each line is compared with the earliest one it shares a key with, by edit
   distance.

Keys of a replaced character hold its place. All lines under such a key are
within one edit of each other, and all variants under an unplaced key are
within one edit of the line they come down to. The earliest line of a key thus
stands for all, and no pairs within a group are needed.

Everything is a built-in Spark function. Earlier means a smaller ``doc_id``,
then a smaller line number. Blank lines, of white space only, always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.llm.tables import unused_name, written

EDITED_FROM = 20
"""Length from which both lines of a pair may differ by an edit."""

FILTER_BITS = 2**26
"""Size of the bit set that tells most lines without a partner; 8 MB however large the corpus is."""


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, line`` of every line that is not blank."""
    return (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"\S"))
    )


def _hashed(lines: DataFrame) -> DataFrame:
    """The lines with hashes in place of their text, so that later steps move few bytes."""
    return lines.select(
        "doc_id",
        "text_hash",
        "line_no",
        F.unhex(F.md5("line")).alias("content"),
        F.xxhash64("line").alias("h"),
        F.length("line").alias("n"),
        _halves(F.col("line")).alias("halves"),
    )


def _halves(line: Column) -> Column:
    """Keys of a line's first and last half, with the half's length.

    A line also gives the halves of a line that is one character shorter, so
    that it meets those it exceeds by one.
    """
    n = F.length(line)
    sizes = F.array_distinct(F.array(F.floor(n / 2), F.floor((n - 1) / 2)))
    return F.flatten(
        F.transform(
            sizes,
            lambda size: F.array(
                F.struct(F.xxhash64(F.lit(0), size, F.substring(line, F.lit(1), size)).alias("half"), size.alias("size"), F.lit(True).alias("first")),
                F.struct(F.xxhash64(F.lit(1), size, F.right(line, size)).alias("half"), size.alias("size"), F.lit(False).alias("first")),
            ),
        )
    )


def _variant_keys(half: Column, rest: Column) -> Column:
    """Keys of ``rest`` as it is and with each of its characters deleted.

    The columns ``longer``, ``shorter`` and ``equal`` tell which lengths the
    lines have that share the half: a longer line meets the whole rest, a
    shorter one the rest less a character, an equal one that with its place.
    """
    n = F.length(rest)

    def without(i: Column) -> Column:
        return F.concat(F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, n))

    places = F.when((n > 0) & (F.col("shorter") | F.col("equal")), F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    deleted = F.transform(
        F.transform(places, lambda i: F.xxhash64(half, without(i))),
        lambda key, i: F.array(F.when(F.col("equal"), F.xxhash64(key, i)), F.when(F.col("shorter"), key)),
    )
    whole = F.array(F.when(F.col("longer"), F.struct(F.xxhash64(half, rest).alias("key"), F.lit(True).alias("whole"))))
    cut = F.transform(F.array_distinct(F.array_compact(F.flatten(deleted))), lambda k: F.struct(k.alias("key"), F.lit(False).alias("whole")))
    return F.concat(F.array_compact(whole), cut)


def _meeting(hashed: DataFrame, edited_from: int) -> DataFrame:
    """Distinct lines by the halves they share with a line of about their length.

    Returns ``h, half, size, first`` and whether a ``longer``, ``shorter`` or
    ``equal`` line is there to be met by that half.
    """
    halves = hashed.where(F.col("n") >= edited_from).select("h", "n", F.explode("halves").alias("part")).select("h", "n", "part.*")
    shared = halves.groupBy("half").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low != high")
    shared = written(shared.select("half"), "shared-halves")
    rows = written(halves.join(shared, "half", "left_semi").distinct(), "line-halves")
    # A half of one size belongs to lines of three lengths at most, so these sets are small.
    lengths = (
        rows.groupBy("half", "n")
        .agg((F.min("h") != F.max("h")).alias("several"))
        .groupBy("half")
        .agg(F.collect_set("n").alias("lengths"), F.collect_set(F.when(F.col("several"), F.col("n"))).alias("repeated"))
    )
    own, of_shorter = F.col("size") == F.floor(F.col("n") / 2), F.col("size") == F.floor((F.col("n") - 1) / 2)
    return (
        rows.join(lengths, "half")
        .select(
            "h",
            "half",
            "size",
            "first",
            (own & F.array_contains("lengths", F.col("n") + 1)).alias("longer"),
            (of_shorter & F.array_contains("lengths", F.col("n") - 1)).alias("shorter"),
            (own & F.array_contains("repeated", F.col("n"))).alias("equal"),
        )
        .where("longer or shorter or equal")
    )


def _likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose hash ``h`` is in ``wanted``, and few others.

    A bit set of the wanted hashes, in slices, goes to every task. The more
    hashes it holds, the more others pass, so an exact join must follow.
    """
    bit = F.pmod("h", F.lit(FILTER_BITS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(bit).alias("slice")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("slice", F.bitmap_bucket_number(bit))
        .join(F.broadcast(bits), "slice")
        .where(F.getbit(byte, (place % 8).cast("int")) == 1)
        .drop("slice", "bits")
    )


def _near_repeats(lines: DataFrame, hashed: DataFrame, edited_from: int) -> DataFrame:
    """``content`` of the distinct lines that have an earlier one within one edit."""
    meeting = written(_meeting(hashed, edited_from), "meeting-halves")

    wanted = meeting.select("h").distinct()
    places = lines.select(F.xxhash64("line").alias("h"), "line", F.struct("doc_id", "line_no").alias("place"))
    # Without the bit set, the text of every line would be shuffled to fetch a few. The exact join
    # is an inner one, since Spark would move a semi-join below the bit set.
    texts = (
        _likely_among(places, wanted)
        .join(wanted, "h")
        .groupBy("h")
        .agg(F.first("line").alias("line"), F.min("place").alias("place"))
        .orderBy("place")
    )
    # Ids that grow with the place in the corpus.
    texts = written(texts.select("h", "line", F.monotonically_increasing_id().alias("order")), "meeting-lines")

    rest = F.when(F.col("first"), F.substring("line", F.col("size") + 1, F.length("line"))).otherwise(
        F.substring("line", F.lit(1), F.length("line") - F.col("size"))
    )
    variants = (
        meeting.join(texts, "h")
        .select("order", F.explode(_variant_keys(F.col("half"), rest)).alias("variant"))
        .select("order", "variant.*")
    )
    variants = written(variants, "line-variants")
    earliest = (
        variants.groupBy("key")
        .agg(
            F.min(F.when(~F.col("whole"), F.col("order"))).alias("cut"),
            F.min(F.when(F.col("whole"), F.col("order"))).alias("uncut"),
            F.min("order").alias("low"),
            F.max("order").alias("high"),
        )
        .where("low != high")
    )
    # A cut line meets the uncut one or the first of its own kind; the uncut line meets the first cut one.
    partners = F.explode(F.when(F.col("whole"), F.array("cut")).otherwise(F.array("cut", "uncut")))
    pairs = variants.join(earliest, "key").select("order", partners.alias("other")).where("other < order").distinct()
    line, other = texts.select("order", "h", "line"), texts.select(F.col("order").alias("other"), F.col("line").alias("other_line"))
    return (
        pairs.join(other, "other")
        .join(line, "order")
        .where(F.levenshtein("line", "other_line", 1) >= 0)
        .select(F.unhex(F.md5("line")).alias("content"))
        .distinct()
    )


def repeated_lines(documents: DataFrame, edited_from: int = EDITED_FROM) -> DataFrame:
    """``doc_id, text_hash, dropped`` of the documents that lose lines.

    ``dropped`` lists line numbers from 0, in order. Documents without an id
    take no part, and rows that repeat with the same id count as one document.
    """
    lines = _lines(documents)
    hashed = written(_hashed(lines), "hashed-lines")
    near = written(_near_repeats(lines, hashed, edited_from), "near-repeats").withColumn("near", F.lit(True))
    keyed = hashed.select("doc_id", "text_hash", "line_no", "content")
    firsts = (
        keyed.groupBy("content")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("place"), F.count(F.lit(1)).alias("n"))
        .join(near, "content", "left")
        .where("n > 1 or near")
    )
    return (
        keyed.join(firsts, "content")
        .where(F.col("near") | (F.struct("doc_id", "line_no") != F.col("place")))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))
    )


def drop_repeated_lines(documents: DataFrame, edited_from: int = EDITED_FROM) -> DataFrame:
    """The documents, with all their columns, without their repeated lines.

    A document all of whose lines repeat stays, with an empty text.
    """
    lost = unused_name(documents, "lost")
    found = repeated_lines(documents, edited_from).select(F.struct("doc_id", "text_hash", "dropped").alias(lost))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(f"{lost}.dropped"), i))
    text = F.when(F.col(lost).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    same = (F.col("doc_id") == F.col(f"{lost}.doc_id")) & (F.xxhash64("text") == F.col(f"{lost}.text_hash"))
    joined = documents.join(found, same, "left")
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns))
