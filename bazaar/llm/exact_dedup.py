"""Exact deduplication by composable polynomial fingerprints, confirmed chunk by chunk.

A text's fingerprint is a pair of polynomials over its bytes, each modulo 2^31 - 1. The
fingerprint of a concatenation follows from those of its parts,
`H(xy) = H(x) * B^len(y) + H(y)`, so texts of any length are hashed in chunks of bounded
size. Documents with equal fingerprint and length are then compared with the document
that stays, chunk against chunk in a merge join. Texts that share a fingerprint but not
their bytes are grouped anew until each is compared with an equal text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import map_batches, materialise, read_documents, utf8_values

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_220_703_125)
CHUNK_BYTES = 1 << 16
COPIES_PER_SALT = 256  # copies that are compared with one replica of the text that stays
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _powers(base: int) -> np.ndarray:
    out = np.empty(CHUNK_BYTES, dtype=np.uint64)
    value = 1
    for i in range(CHUNK_BYTES):
        out[i] = value
        value = value * base % PRIME
    return out[::-1].copy()  # the last byte of a chunk has power 0


_POWERS: list[np.ndarray] = []


def chunk_hash(chunk: bytes) -> tuple[int, ...]:
    """Fingerprint of at most CHUNK_BYTES bytes. Bytes count from 1, so that leading zero bytes matter."""
    if not _POWERS:
        _POWERS.extend(_powers(base) for base in BASES)
    values = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    # At most 2^16 products below 2^40: the sum fits 64 bits.
    return tuple(int(np.dot(values, p[CHUNK_BYTES - len(chunk):])) % PRIME for p in _POWERS)


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """Fingerprint of a concatenation, from those of its two parts and the length of the second."""
    return tuple((a * pow(base, right_length, PRIME) + b) % PRIME for a, b, base in zip(left, right, BASES))


def fingerprint(data: bytes) -> int:
    value: tuple[int, ...] = (0,) * len(BASES)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start:start + CHUNK_BYTES]
        value = combine(value, chunk_hash(chunk), len(chunk))
    return value[0] << 31 | value[1]


def collapse_white_space(data: bytes) -> bytes:
    """Every run of ASCII white space as one space, also at the ends."""
    words = data.split()
    if not words:
        return b" " if data else b""
    return (b" " if data[0] in WHITE_SPACE else b"") + b" ".join(words) + (b" " if data[-1] in WHITE_SPACE else b"")


def _describe(batch: pa.RecordBatch) -> dict[str, object]:
    texts = [collapse_white_space(data) for data in utf8_values(batch)]
    return {"doc_id": batch.column("doc_id"), "print": [fingerprint(t) for t in texts], "n_bytes": [len(t) for t in texts],
            "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts]}


def _chunks(texts: DataFrame) -> DataFrame:
    """One row per chunk of the binary column `body`; an empty text has one empty chunk."""
    last = F.greatest(F.ceil(F.length("body") / CHUNK_BYTES), F.lit(1)) - 1
    return (texts.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
            .withColumn("body", F.expr(f"substring(body, cast(chunk_no * {CHUNK_BYTES} + 1 as int), {CHUNK_BYTES})")))


def _unequal(claims: DataFrame, texts: DataFrame) -> DataFrame:
    """Claims (doc_id, keep_id, salts) whose two texts differ.

    The copies of one text are spread over `salts` keys, each with its own replica of the
    text that stays: a group of any size is split, at one replica per COPIES_PER_SALT copies.
    """
    copies = _chunks(claims.join(texts, "doc_id").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("salts"))))
    kept = claims.select("keep_id", "salts").distinct().join(texts.withColumnRenamed("doc_id", "keep_id"), "keep_id")
    kept = _chunks(kept.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))))
    pairs = copies.join(kept.withColumnRenamed("body", "kept_body"), ["keep_id", "salt", "chunk_no"])
    return pairs.filter(F.col("body") != F.col("kept_body")).select("doc_id", "print", "n_bytes").distinct()


def _claims(prints: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Per document of a group of several: the smallest doc_id of its fingerprint, which would stay."""
    groups = materialise(prints.groupBy("print", "n_bytes")
                         .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
                         .filter("n > 1").withColumn("salts", F.ceil(F.col("n") / COPIES_PER_SALT)).drop("n"), purpose)
    return groups, prints.join(groups, ["print", "n_bytes"]).filter("doc_id <> keep_id")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to the length of white-space runs.

    Reads `doc_id` and `text` and returns one row per doc_id: `keep_id` (the smallest doc_id
    with that text), `group_size`, `kept` and `text_sha256` of the normalised text. A null
    text counts as empty, and empty texts equal each other. Rows that repeat a doc_id count
    as one document, by the row with the smallest digest. An empty table gives no rows.
    Other columns are ignored.
    """
    source = docs.select("doc_id", "text")
    described = map_batches(source, "doc_id long, print long, n_bytes long, text_sha256 string", _describe)
    prints = materialise(described.groupBy("doc_id").agg(F.min(F.struct("text_sha256", "print", "n_bytes")).alias("p"))
                         .select("doc_id", "p.*"), "fingerprints")
    groups, claims = _claims(prints.drop("text_sha256"), "fingerprint-groups")
    shared = prints.join(groups.select("print", "n_bytes"), ["print", "n_bytes"], "left_semi").select("doc_id", "text_sha256")
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")
    texts = materialise(source.join(shared, "doc_id").select("doc_id", "text_sha256", body.alias("body"))
                        .filter(F.sha2("body", 256) == F.col("text_sha256"))
                        .dropDuplicates(["doc_id"]).select("doc_id", "body"), "shared-texts")
    settled = claims.select("doc_id", "keep_id")
    while True:
        unequal = materialise(_unequal(claims, texts), "unequal-texts")
        if unequal.isEmpty():
            break
        settled = settled.join(unequal, "doc_id", "left_anti")
        _, claims = _claims(unequal, "fingerprint-groups")
        settled = materialise(settled.unionByName(claims.select("doc_id", "keep_id")), "settled-copies")
    sizes = settled.groupBy("keep_id").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    named = (prints.select("doc_id", "text_sha256").join(settled, "doc_id", "left")
             .withColumn("keep_id", F.coalesce("keep_id", "doc_id")))
    return (named.join(sizes, "keep_id", "left")
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate groups of the whole `documents` table."""
    return exact_duplicates(read_documents(spark, root))
