"""SimHash near-deduplication with Golay-code keys.

The binary Golay code [23, 12, 7] is perfect: every 23-bit word lies within 3 bits of exactly
one of 4,096 codewords. A 64-bit fingerprint is cut into three segments. If two fingerprints
differ in at most 3 bits, two of the segments differ in at most one bit each. For a segment
one bit away, the codeword nearest to it lies within 4 bits of ours. So each fingerprint is
filed under every pair of codewords within 4 bits of two of its segments, and looks itself up
under the pairs of nearest codewords: no link is missed. The join keeps pairs within the
stated distance, and documents linked directly or through others form a component.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import map_batches, materialise, read_documents, row_key, rows_by_key, utf8_values
from bazaar.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ONES = np.uint64(0x0101010101010101)


def shingle_hashes(data: bytes, words_per_shingle: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every shingle of a text, repeats included; A-Z count as a-z."""
    words = data.translate(_LOWER).split()
    if len(words) <= words_per_shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    return list(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its hashes. `counts` splits `hashes` by document.

    Eight bits are counted at once, one per byte of a 64-bit word, in runs of at most 255 hashes.
    """
    out = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    sizes = counts[filled]
    runs = -(-sizes // 255)
    first_run = np.concatenate(([0], np.cumsum(runs)[:-1]))
    first_hash = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(first_hash, runs) + 255 * within
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _ONES, starts)
        per_byte = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            out[filled] |= (2 * per_byte[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def _fingerprints(words_per_shingle: int):
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        hashes, counts = [], []
        for data in utf8_values(batch):
            own = shingle_hashes(data, words_per_shingle)
            counts.append(len(own))
            hashes.append(np.array(own, dtype=np.uint64))
        bits = majority_bits(np.concatenate(hashes), np.array(counts, dtype=np.int64))
        return {"doc_id": batch.column("doc_id"), "fingerprint": bits.view(np.int64)}
    return convert


@cache
def golay_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Error patterns by syndrome: the one of at most 3 bits, and all of at most 4 bits (padded by repeats)."""
    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word
    single = [syndrome(1 << bit) for bit in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for bit in bits:
                s ^= single[bit]
            found[s].append(sum(1 << bit for bit in bits))
    most = max(map(len, found))
    return (np.array([own[0] for own in found], dtype=np.int64),
            np.array([own + [own[0]] * (most - len(own)) for own in found], dtype=np.int64))


@cache
def _syndromes() -> np.ndarray:
    """Syndrome of every 23-bit word, doubled bit by bit."""
    table = np.zeros(1, dtype=np.int64)
    value = 1
    for bit in range(23):
        table = np.concatenate((table, table ^ value))
        value = value << 1 ^ (GENERATOR if value << 1 >> 11 & 1 else 0)
    return table


def codeword_keys(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the codeword nearest to each 23-bit word, and of all codewords within 4 bits (rows, padded by repeats)."""
    nearest, near = golay_patterns()
    syndrome = _syndromes()[segment]
    return (segment ^ nearest[syndrome]) >> 11, (segment[:, None] ^ near[syndrome]) >> 11


def _filed(batch: pa.RecordBatch) -> dict[str, object]:
    """Every key under which a fingerprint is filed; `looks` marks those it looks up."""
    prints = batch.column("fingerprint").to_numpy()
    parts = [codeword_keys(prints >> first & (1 << width) - 1) for first, width in SEGMENTS]
    keys, rows, looks = [], [], []
    row = np.arange(len(prints))
    for which, (a, b) in enumerate(combinations(range(3), 2)):
        (near_a, all_a), (near_b, all_b) = parts[a], parts[b]
        pairs = (all_a[:, :, None] << 12 | all_b[:, None, :]).reshape(len(prints), -1)
        own = near_a << 12 | near_b
        ordered = np.sort(pairs, axis=1)
        fresh = np.concatenate((np.ones((len(prints), 1), dtype=bool), ordered[:, 1:] != ordered[:, :-1]), axis=1)
        keys.append(which << 24 | ordered[fresh])
        rows.append(np.broadcast_to(row[:, None], ordered.shape)[fresh])
        looks.append((ordered == own[:, None])[fresh])
    return {"key": np.concatenate(keys), "fingerprint": prints[np.concatenate(rows)], "looks": np.concatenate(looks)}


def near_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (low, high) of different fingerprints at most `max_distance` (3 or fewer) bits apart."""
    if max_distance > MAX_DISTANCE:
        raise ValueError("the keys find pairs up to 3 bits apart")
    filed = map_batches(prints.select("fingerprint"), "key int, fingerprint long, looks boolean", _filed)
    filed = materialise(filed, "fingerprint-keys")
    looking = filed.filter("looks").select("key", F.col("fingerprint").alias("other"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = filed.join(looking, (filed["key"] == looking["key"]) & (F.col("fingerprint") != F.col("other")) & (apart <= max_distance))
    return pairs.select(F.least("fingerprint", "other").alias("low"), F.greatest("fingerprint", "other").alias("high")).distinct()


def simhash_components(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Near-duplicate groups: doc_id, `fingerprint` (16 hex digits) and `component_id`, the smallest doc_id of the group.

    Reads `doc_id` and `text`, whole texts, and returns a row for each input row. Texts with
    fewer words than a shingle count as one shingle; texts without words, null included, have
    fingerprint zero and are linked like any other. Documents with equal fingerprints are one
    node of the search, so copies cost nothing. An empty table gives no rows.
    """
    prints = materialise(map_batches(docs.select("doc_id", "text"), "doc_id long, fingerprint long", _fingerprints(words_per_shingle)),
                         "fingerprints")
    nodes = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(near_pairs(nodes, max_distance), "low", "high")
    grouped = nodes.join(labels, nodes["fingerprint"] == labels["node"], "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialise(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One row of `docs` for each near-duplicate group.

    Rows are judged by their own text, also where they share a doc_id. Texts without words, null ones
    included, are one group. Other columns come back as they were.
    """
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    groups = materialise(simhash_components(keyed, **options).groupBy("doc_id").agg(F.first("component_id").alias("stays"), F.count(F.lit(1)).alias("rows")), "near-copy-groups")
    kept = rows_by_key(docs, groups.filter("doc_id <> stays").select("doc_id"))
    repeated = groups.filter("doc_id = stays AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    # Equal rows under one doc_id share their key, so that one of them has to be picked.
    again = rows_by_key(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return rows_by_key(kept, repeated).unionByName(again)


def simhash_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table: shingles of 3 words, at most 3 bits apart."""
    return simhash_components(read_documents(spark, root))
