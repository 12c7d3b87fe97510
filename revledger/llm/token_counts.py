"""Token counts with a digest cache.

A text's count depends on nothing but its content and the tokenizer, so counts
are stored under the SHA-256 digests of both. A run looks up every document,
encodes each text that the cache lacks once, however many documents hold it,
and appends the new counts. An append that fails leaves no files behind; two
runs that append the same digests at once do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.encoding import encoder
from revledger.llm.tables import send_short_batches

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def token_counts(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row, repeated rows included.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file; ``cache`` is a
    folder shared by the cluster, made if missing. A null text counts as empty.
    """
    spark = documents.sparkSession
    send_short_batches(spark)
    with open(tokenizer, encoding="utf-8") as file:
        description = file.read()
    version = hashlib.sha256(f"{tokenizers.__version__}\n{description}".encode()).hexdigest()
    shared = spark.sparkContext.broadcast(description)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    def stored() -> DataFrame:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            lengths = [len(encode([t])[0]) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(lengths), pa.string()), pa.array(lengths, pa.int64())],
                ["content", "tokenizer", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text")).withColumn("content", F.unhex(F.sha2("text", 256)))
    # Copies meet in their task first, so a text that many documents share is sent on once a task.
    misses = rows.groupBy("content").agg(F.first("text").alias("text")).join(stored(), "content", "left_anti")
    misses.select("content", "text").mapInArrow(counted, CACHE_SCHEMA).write.mode("append").parquet(cache)
    sized = rows.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(stored(), "content").select("doc_id", "n_bytes", "n_tokens")
