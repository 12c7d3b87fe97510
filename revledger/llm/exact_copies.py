"""Exact copies: documents whose texts are equal apart from white space.

Rows group by the 128-bit hash of their text without white space and, within a
hash, by the bytes of that text, so two texts that only share a hash stay
apart. Each task first reduces the copies it holds to one row, so a text that
makes up a large part of the corpus reaches the shuffle once per task.

Of equal texts the one with the most characters stays, then the smallest
``doc_id`` (null last). A null text counts as empty; empty texts are copies of
each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without the characters of ``WHITE_SPACE``; empty for null."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _preference(text: Column, doc_id: Column) -> Column:
    """Smallest for the row that stays."""
    return F.struct(
        (-F.length(F.coalesce(text, F.lit("")))).alias("shortness"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id")
    )


def copy_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row.

    Rows that repeat with the same id are all marked as kept; ``drop_copies``
    leaves one of them.
    """
    bare = documents.select(
        "doc_id", F.col("text").alias("original"), without_white_space(F.col("text")).alias("bare")
    )
    hashed = bare.select(
        "doc_id", "original", "bare", F.unhex(F.md5("bare")).alias("hash"), F.sha2("bare", 256).alias("text_sha256")
    )
    groups = (
        hashed.groupBy("hash", "bare")
        .agg(
            F.min(_preference(F.col("original"), F.col("doc_id"))).alias("best"),
            F.count(F.lit(1)).alias("group_size"),
        )
        .select("hash", F.sha2("bare", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"), "group_size")
    )
    return (
        hashed.select("doc_id", "hash", "text_sha256")
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """One whole row of each group of equal texts, with the columns of ``documents``."""
    bare = without_white_space(F.col("text"))
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    return (
        documents.select(
            _preference(F.col("text"), F.col("doc_id")).alias("rank"), row.alias("row"), bare.alias("bare")
        )
        .groupBy(F.unhex(F.md5("bare")).alias("hash"), "bare")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )
