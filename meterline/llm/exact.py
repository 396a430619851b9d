"""Exact duplicates by composable polynomial fingerprints.

A text's bytes are the digits of a number in a fixed base, taken modulo two primes. Chunks are hashed
independently, and the fingerprint of ``left + right`` is ``left * base ** len(right) + right``, so a
huge text needs no single pass in order. Equal fingerprints are only a proposal: the texts behind
them are compared chunk by chunk before any row is called a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table, stored
from meterline.operators.sizing import bounded_broadcast

# Primes below 2**40: a chunk of 2**16 bytes times powers below 2**40 sums up within 64 bits.
PRIMES = (1099511627689, 1099511627609)
BASES = (687194767363, 549755813911)
CHUNK_BYTES = 1 << 16


def _powers(base: int, prime: int) -> np.ndarray:
    out, power = np.empty(CHUNK_BYTES, dtype=np.uint64), 1
    for i in range(CHUNK_BYTES - 1, -1, -1):
        out[i] = power
        power = power * base % prime
    return out


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Fingerprint of two joined pieces from theirs and the length of the right one in bytes."""
    return tuple((a * pow(base, right_length, prime) + b) % prime
                 for a, b, base, prime in zip(left, right, BASES, PRIMES))


def chunk_fingerprint(data: bytes, powers: list[np.ndarray]) -> tuple[int, int]:
    """Fingerprint of at most ``CHUNK_BYTES`` bytes."""
    digits = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
    return tuple(int(digits @ p[CHUNK_BYTES - len(digits):]) % prime for p, prime in zip(powers, PRIMES))


def fingerprint(data: bytes, powers: list[np.ndarray]) -> tuple[int, int]:
    total = (0, 0)
    for at in range(0, len(data), CHUNK_BYTES):
        chunk = data[at:at + CHUNK_BYTES]
        total = combine(total, chunk_fingerprint(chunk, powers), len(chunk))
    return total


def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    powers = [_powers(base, prime) for base, prime in zip(BASES, PRIMES)]
    for batch in texts:
        yield pd.DataFrame([fingerprint(t.encode("utf-8", "surrogatepass"), powers) for t in batch],
                           columns=["a", "b"], dtype="int64")


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _chunks(text: Column) -> Column:
    """Numbered pieces of a text, for comparison one piece at a time."""
    size = CHUNK_BYTES // 4
    count = F.greatest(F.ceil(F.length(text) / size), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1),
                       lambda i: F.struct(i.alias("at"), F.substring(text, i * size + 1, F.lit(size)).alias("piece")))


def colliding_fingerprints(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of the ``repeated`` fingerprints that stand for more than one text.

    Copies of one text have the same piece at every place. Grouping on the pieces themselves merges
    equal ones before the shuffle, so a text with very many copies costs one row per task and place.
    """
    suspects = texts.join(repeated, "_quick").select("fp", F.inline(_chunks(F.col("_norm"))))
    distinct = suspects.groupBy("fp", "at", "piece").agg(F.lit(1).alias("_one"))
    return distinct.groupBy("fp", "at").count().where("count > 1").select("fp").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find rows with equal normalised text.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest id of the equal rows),
    ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat an id with the same text are equal
    rows too and all carry ``kept`` for the smallest id. Null and empty texts are equal to each other;
    null ids come last and are kept only when no equal row has an id. Other columns are ignored.
    """
    polynomial = F.pandas_udf(fingerprints, "struct<a: bigint, b: bigint>")
    texts = docs.select("doc_id", normalised(F.col("text")).alias("_norm")).withColumn("_quick", F.xxhash64("_norm"))
    marked = stored(texts.select(
        "doc_id", "_quick", polynomial("_norm").alias("_fp"), F.length(F.encode("_norm", "UTF-8")).alias("_n"),
        F.sha2(F.col("_norm").cast("binary"), 256).alias("text_sha256"))
        .select("doc_id", "_quick", "text_sha256", F.struct("_fp.a", "_fp.b", F.col("_n").alias("n")).alias("fp")),
        "fingerprints")
    repeated = (marked.groupBy("fp").agg(F.count("*").alias("_size"), F.collect_set("_quick").alias("_quick"))
                .where("_size > 1").select("fp", F.explode("_quick").alias("_quick")))
    collided = colliding_fingerprints(texts, repeated)
    # A collided fingerprint is split by the text's digest; without collisions this changes no group.
    keyed = (marked.join(collided.withColumn("_split", F.lit(True)), "fp", "left")
             .withColumn("_text", F.when(F.col("_split"), F.col("text_sha256"))))
    groups = keyed.groupBy("fp", "_text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    many = groups.where("group_size > 1").withColumnsRenamed({"fp": "_gfp", "_text": "_gtext"})
    return (keyed.join(many, (F.col("fp") == F.col("_gfp")) & F.col("_text").eqNullSafe(F.col("_gtext")), "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; see ``exact_duplicates``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal normalised texts, all columns unchanged."""
    found = exact_duplicates(docs).select("doc_id", F.col("text_sha256").alias("_sha"), "kept")
    per_key = stored(found.groupBy("doc_id", "_sha").agg(F.max("kept").alias("_kept"), F.count("*").alias("_times"))
                     .where("not _kept or _times > 1"), "copies")
    rows = docs.withColumn("_sha", F.sha2(normalised(F.col("text")).cast("binary"), 256))
    listed = bounded_broadcast(per_key.withColumnRenamed("doc_id", "_id").withColumnRenamed("_sha", "_known"), per_key.count())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_known"))
    single = rows.join(listed, same, "left_anti").select(docs.columns)
    # Rows that repeat a kept id with an equal text: rare, so only they are grouped.
    repeated = rows.join(listed.where("_kept"), same, "left_semi").dropDuplicates(["doc_id", "_sha"])
    return single.unionByName(repeated.select(docs.columns))
