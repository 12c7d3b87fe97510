"""Near copies: documents whose word shingles overlap by a given share.

SuperMinHash signatures are cut into bands; texts that agree in a band are
candidates. Texts with the same shingles are first reduced to one. Then

1. every candidate is compared with the smallest document of its band group, on
   full shingle sets, and the links are grouped by a distributed union-find;
2. where a group of three or more still holds several components, its documents
   are joined exactly: by their rarest shingles, of which two similar sets must
   share one (prefix filter), comparing only documents of different components.
   A bit map of each set bounds how much two sets can share, which rules out
   nearly all pairs below the threshold before they leave the join.

So a large group of copies costs one comparison a document, and no link is lost
for being in a crowded group. With 30 bands of 5 a pair at similarity 0.8 is
missed by all bands once in about 150,000 times, a closer pair less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from revledger.llm.minhash import band_keys, content_key, shingles, signatures
from revledger.llm.tables import send_short_batches, unused_name, written

BANDS = 30
BAND_ROWS = 5
PARITY_LONGS = 16
"""Length of a set's bit map, in 64-bit numbers."""


def _signed(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, content, bands`` of every row."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            keys = band_keys(signatures(sets, BANDS * BAND_ROWS), BANDS)
            bands = pa.ListArray.from_arrays(pa.array(range(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([content_key(s) for s in sets], pa.binary()),
                    bands,
                ],
                ["doc_id", "text_hash", "n_shingles", "content", "bands"],
            )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = StructType(
        [
            rows.schema["doc_id"],
            StructField("text_hash", LongType()),
            StructField("n_shingles", LongType()),
            StructField("content", BinaryType()),
            StructField("bands", ArrayType(LongType())),
        ]
    )
    return rows.mapInArrow(signed, schema)


def _parity(hashes: np.ndarray) -> np.ndarray:
    """A bit map that says for each slot whether an odd number of hashes falls into it.

    Two sets' maps differ in no more bits than the sets differ in elements.
    """
    slots = 64 * PARITY_LONGS
    odd = np.bincount((hashes % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingle_sets(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, shingles, parity`` of the documents whose id is in ``nodes``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, words) for t in batch.column("text").to_pylist()]
            columns = ([s.view("i8") for s in found], [_parity(s) for s in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["node", "shingles", "parity"]
            )

    wanted = documents.select(F.col("doc_id").alias("node"), "text").join(nodes.hint("merge"), "node", "left_semi")
    return wanted.mapInArrow(sets, StructType([wanted.schema["node"], *(StructField(c, ArrayType(LongType())) for c in ("shingles", "parity"))]))


def _similar(a: Column, b: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b)).cast("long")
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    of_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    of_b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(of_a.hint("merge"), "a").join(of_b.hint("merge"), "b").where(_similar(F.col("set_a"), F.col("set_b"), percent)).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node that links ``a, b`` lead to a smaller one.

    The component is the smallest node that can be reached; for that node itself
    there is no row. Every link points from its larger to its smaller node. Each
    round first moves a link's target to the smallest node that the target points
    to, then ties a node's targets to the smallest of them. Neither adds links,
    and they end as one star around the smallest node of each component.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node != component")
    before = None
    while True:
        of_target = links.groupBy(F.col("node").alias("component")).agg(F.min("component").alias("next"))
        links = links.join(of_target, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        smallest = links.groupBy("node").agg(F.min("component").alias("next"))
        others = links.join(smallest, "node").where("component != next").select(F.col("component").alias("node"), F.col("next").alias("component"))
        links = written(smallest.withColumnRenamed("next", "component").unionByName(others), "components")
        hashes = F.xxhash64("node", "component").cast("decimal(20,0)")
        state = links.agg(F.count(F.lit(1)), F.sum(hashes)).first()
        if state == before:
            return links
        before = state


def _links_by_rare_shingles(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Exact links between the given documents' different components."""
    single = sets.where(F.size("shingles") > 0).join(components, "node", "left")
    single = single.select("node", F.coalesce("component", "node").alias("component"), F.size("shingles").cast("long").alias("n"), "shingles", "parity")
    rows = single.select("node", "component", "n", "parity", F.explode("shingles").alias("shingle"))
    seen = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") > 1)
    # A shingle seen once links nothing, but it takes one of the places at the front.
    rare = rows.join(seen, "shingle", "left").withColumn("seen", F.coalesce("seen", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("node").orderBy("seen", "shingle"))
    front = rare.withColumn("place", place).where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("seen") > 1))
    front = front.select("shingle", "node", "component", "n", "parity", "place")
    # The smaller set of a pair must show its part of the overlap even earlier.
    least_shared = F.ceil(F.col("n") * (2 * percent) / (100 + percent))
    small = front.where(F.col("place") <= F.col("n") - least_shared + 1).drop("place")
    large = front.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "parity")))
    differing = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_LONGS)))
    both = F.col("n") + F.col("n_b")
    pairs = (
        small.join(large, "shingle")
        .where(
            (F.struct("n", "node") < F.struct("n_b", "node_b"))
            & (F.col("component") != F.col("component_b"))
            & (100 * F.col("n") >= percent * F.col("n_b"))
            & ((100 + percent) * (both - differing) >= 2 * percent * both)
        )
        .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )
    return _confirmed(pairs, sets, percent)


def near_copy_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` of every row.

    Two rows are linked if ``percent`` or more of the union of their shingle
    sets is shared. ``component_id`` is the smallest ``doc_id`` that links lead
    to. Rows without words are linked with nothing. A row without ``doc_id``
    belongs to a component only through rows with the same shingles; else it
    stays. Rows that share a ``doc_id`` are linked as one document.
    """
    send_short_batches(documents.sparkSession)
    signed = written(_signed(documents, words), "signatures")
    classes = (
        signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("content")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    members = classes.select("node", F.explode("bands").alias("key"))
    groups = members.groupBy("key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = written(members.join(groups, "key"), "band-groups")
    pairs = crowded.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    pairs = written(pairs, "candidates")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    sets = written(_shingle_sets(documents, nodes, words), "shingle-sets")
    links = written(_confirmed(pairs, sets, percent), "links")
    components = _components(links)

    labelled = (
        crowded.where("n > 2").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_nodes = labelled.join(mixed, "key", "left_semi").select("node").distinct()
    open_sets = written(sets.join(open_nodes, "node", "left_semi"), "open-sets")
    more = written(_links_by_rare_shingles(open_sets, components, percent), "more-links")
    if not more.isEmpty():
        components = _components(components.toDF("a", "b").unionByName(more))

    of_content = classes.select("content", "node").join(components, "node", "left")
    of_content = of_content.select("content", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return signed.join(of_content, "content", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows, with all their columns, that ``near_copy_groups`` keeps."""
    dropped = near_copy_groups(documents, words, percent).where(~F.col("kept"))
    copy = unused_name(documents, "copy")
    dropped = dropped.select(F.struct("doc_id", "text_hash").alias(copy)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(f"{copy}.doc_id")) & (F.xxhash64("text") == F.col(f"{copy}.text_hash"))
    return documents.join(dropped, same, "left_anti")
