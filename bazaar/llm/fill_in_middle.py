"""Turn texts into fill-in-the-middle examples: prefix, suffix and middle behind markers.

Texts are cut at character positions, but stored as UTF-8 bytes. A learned index finds the byte
where a character starts: straight lines predict it within a small error, and a stored
correction for each character makes it exact.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import map_batches, read_documents, utf8_values

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT, SEED = 10, 20, 1
MOST_ERROR = 127  # corrections take one byte each


class CharacterIndex:
    """Where each character of a UTF-8 text starts; the last position is the text's end."""

    def __init__(self, data: bytes):
        starts = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80), len(data))
        self.length = len(starts) - 1
        self.firsts: list[int] = []  # of each line: first character, its byte, and rise over run
        self.lines: list[tuple[int, int, int]] = []
        self.corrections = np.zeros(len(starts), dtype=np.int8)
        waiting = [(0, len(starts))]
        while waiting:
            first, end = waiting.pop()
            base, rise, run = int(starts[first]), int(starts[end - 1] - starts[first]), max(end - 1 - first, 1)
            errors = starts[first:end] - (base + np.arange(end - first) * rise // run)
            if max(errors.max(), -errors.min()) > MOST_ERROR:
                middle = (first + end) // 2
                waiting += [(middle, end), (first, middle)]
            else:
                self.firsts.append(first)
                self.lines.append((base, rise, run))
                self.corrections[first:end] = errors

    def byte_of(self, character: int) -> int:
        line = bisect_right(self.firsts, character) - 1
        base, rise, run = self.lines[line]
        return base + (character - self.firsts[line]) * rise // run + int(self.corrections[character])


def _example(doc_id: int | None, data: bytes, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, bytes]:
    index = CharacterIndex(data)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, keep, order = (int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not data or p in data or s in data or m in data or keep % 100 >= 100 - plain_percent:
        return index.length, "plain", None, None, data
    first, last = sorted((one % (index.length + 1), two % (index.length + 1)))
    a, b = index.byte_of(first), index.byte_of(last)
    suffix_first = order % 100 < suffix_first_percent
    out = (s, data[b:], p, data[:a], m, data[a:b]) if suffix_first else (p, data[:a], s, data[b:], m, data[a:b])
    return index.length, "spm" if suffix_first else "psm", first, last - first, b"".join(out)


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """doc_id, n (characters), form, prefix_chars, middle_chars and `output`, the example, for every row.

    Form 'psm' puts the suffix before the middle, 'spm' puts it first of all, and 'plain' leaves the text
    as it is. Cuts and form follow from a hash of seed and doc_id, so reruns agree and rows that repeat an
    id are cut alike. Null texts count as empty; empty texts and those that hold a marker stay plain. A
    null doc_id counts as no digits. An empty table gives no rows, and other columns are ignored.
    """
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        ids = batch.column("doc_id")
        made = [_example(i, data, seed, plain_percent, suffix_first_percent) for i, data in zip(ids.to_pylist(), utf8_values(batch))]
        n, form, prefix, middle, output = zip(*made)
        return {"doc_id": ids, "n": n, "form": form, "prefix_chars": prefix, "middle_chars": middle, "output": pa.array(output, pa.binary()).cast(pa.string())}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string", convert)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), F.when(form == "spm", f"{PREFIX}|{MIDDLE}").otherwise(f"{SUFFIX}|{MIDDLE}"))
    return (F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
            .when(form == "spm", F.concat(parts[1], parts[2], parts[0])).otherwise(output))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """Examples from the whole `documents` table, described by digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_documents(spark, root))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
