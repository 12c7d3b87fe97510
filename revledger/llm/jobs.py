"""Corpus jobs: each takes a Spark session and the folder of the corpus tables.

The functions apply an operator with its production parameters to a whole table
and return one row for each of its rows (or pieces), with digests of texts and
token ids instead of these themselves.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm import (
    exact_copies,
    filter_audit,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    quality,
    repeated_lines,
    secrets,
    token_counts,
    url_filter,
    whitening,
)
from revledger.llm.tables import new_folder, table


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality.fit_quality(documents, labels.where(~quality.held_out(F.col("doc_id"))))
    return quality.quality_scores(documents, model).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4096 tokens: where each piece of a document lies."""
    pieces = packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_copies.near_copy_groups(table(spark, root, "documents"), words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the training mix takes, in training order."""
    rows = table(spark, root, "documents").select("doc_id", "text", "source")
    return (
        mixing.training_positions(rows)
        .select(
            "doc_id",
            "mix.size",
            "mix.source_size",
            "mix.target",
            (F.col("mix.size") * F.size("mix.positions")).alias("taken"),
            F.array_min("mix.positions").alias("position"),
            F.col("mix.positions").alias("positions"),
        )
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts apart from white space, and which of them stays."""
    return exact_copies.copy_groups(table(spark, root, "documents"))


def token_counts_of_documents(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens.

    Name a lasting ``cache`` folder to encode only texts that no earlier run
    has seen; without one the run starts with an empty cache of its own.
    """
    counts = token_counts.token_counts(
        table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), cache or new_folder(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL: a rule's, or that of its host's reputation."""
    pages = table(spark, root, "pages")
    outcomes = url_filter.outcomes_by_document(pages, table(spark, root, "labels"))
    return url_filter.judged_pages(pages, outcomes)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets stand in every document: counts, a digest of the patterns' finds, and all spans."""
    documents = table(spark, root, "documents")
    found = secrets.find_secrets(documents, secrets.fit_tagger(documents))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        of_kind("assign"),
        of_kind("access"),
        of_kind("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def repeated_lines_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every document that an earlier line repeats, long ones give or take one character."""
    documents = table(spark, root, "documents")
    found = repeated_lines.repeated_lines(documents)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    return rows.join(found, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped_lines")
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's first 8 whitened components, one row each, on a grid of 1024 steps a unit.

    ``deviation`` is the squared distance from the mean, times ``n`` squared;
    null where a long can't hold it.
    """
    steps = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 1024), F.lit(100_000)))
    vectors = whitening.usable(table(spark, root, "embeddings")).select("vec_id", steps.alias("embedding"))

    def rows(model: whitening.Whitening) -> DataFrame:
        zero = F.lit(0).cast("decimal(38,0)")
        offsets = F.zip_with("embedding", F.lit(model.sums), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
        deviation = F.aggregate(offsets, zero, lambda total, d: (total + d * d).cast("decimal(38,0)"))
        explained = F.lit((model.variances / model.total_variance).tolist() if len(model.variances) else [0.0])
        return (
            whitening.whitened(vectors, model)
            .select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select(
                "vec_id",
                (F.col("place") + 1).alias("component"),
                F.lit(model.n).cast("long").alias("n"),
                "deviation",
                "whitened",
                explained[F.col("place")].alias("explained"),
                F.lit(model.identity_error).alias("identity_error"),
            )
        )

    empty = spark.createDataFrame(
        [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    return reduce(DataFrame.unionAll, map(rows, whitening.fit_whitening(vectors).values()), empty)


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language, in every order in which they can run."""
    counts = filter_audit.fail_counts(table(spark, root, "documents"), table(spark, root, "labels"))
    return filter_audit.interactions(counts, "ABCDE")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document, and where short statements of them stand."""
    found = licenses.license_spans(table(spark, root, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(phrases, lambda s: s["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        "score",
    )
