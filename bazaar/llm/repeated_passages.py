"""Remove passages that occur more than once, by a depth-limited radix sort of suffixes.

Suffixes are told apart only up to `depth` bytes, digit by digit from the most significant
one, and a suffix that is alone in its group drops out after every pass:

1. the first BLOCK_BYTES bytes of the suffixes that represent the stretches of the corpus
   (see `repeat_runs`);
2. all bytes around such a suffix that its run of stretches covers: where these are equal,
   every stretch of the run is repeated;
3. for runs that agree in the first digit only, the full `depth` bytes of each stretch.

Groups that remain are the repeated stretches, and no other. Groups are counted with partial
aggregation and joined back, so none has to fit a task. Bytes are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import free_shuffles, map_batches, materialise, read_documents, utf8_values
from bazaar.llm.repeat_runs import runs, stretch_hashes

DEPTH = 200


def _runs(depth: int):
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        found = runs(utf8_values(batch), depth)
        return {"doc_id": batch.column("doc_id").to_numpy()[found["text"]], "first": found["first"], "stretches": found["stretches"],
                "block": found["block"].view(np.int64), "whole": found["whole"].view(np.int64)}
    return convert


def _stretches(depth: int):
    """Hash and place of every stretch of the runs listed with a text; place is null where the run is settled."""
    def convert(batch: pa.RecordBatch) -> dict[str, object] | None:
        doc_ids, hashes, places = [], [], []
        for doc_id, text, listed in zip(batch.column("doc_id").to_pylist(), utf8_values(batch), batch.column("runs").to_pylist()):
            for run in listed:
                if run["first"] + run["stretches"] + depth - 1 <= len(text):
                    hashes.append(stretch_hashes(text, run["first"], run["stretches"], depth))
                    places.append(np.full(run["stretches"], -1) if run["settled"] else run["first"] + np.arange(run["stretches"]))
                    doc_ids.append(np.full(run["stretches"], doc_id))
        if not hashes:
            return None
        return {"stretch": np.concatenate(hashes).view(np.int64), "doc_id": np.concatenate(doc_ids), "first": np.concatenate(places)}
    return convert


def repeated_stretches(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Stretches of `depth` bytes that start anywhere else too: (doc_id, first, stretches), `stretches` starts from `first` on."""
    spark = docs.sparkSession
    columns = "doc_id long, first int, stretches int, block long, whole long"
    found = map_batches(docs.select("doc_id", "text"), columns, _runs(depth))
    blocks = materialise(found.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                         .filter("n > 1").select("block", (F.col("low") != F.col("high")).alias("mixed")), "repeated-blocks")
    free_shuffles(spark)
    candidates = materialise(found.join(blocks, "block"), "repeated-runs")
    free_shuffles(spark)
    mixed = candidates.filter("mixed")
    wholes = materialise(mixed.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "stretches")).alias("run")),
                         "runs-by-content")
    covered = candidates.filter("not mixed").select("doc_id", "first", "stretches").unionByName(
        mixed.join(wholes.filter("n > 1").select("whole"), "whole").select("doc_id", "first", "stretches"))
    # One run for each content goes on to the last digit.
    listed = wholes.groupBy("run.doc_id").agg(F.collect_list(F.struct("run.first", "run.stretches", (F.col("n") > 1).alias("settled"))).alias("runs"))
    stretches = materialise(map_batches(docs.select("doc_id", "text").join(listed, "doc_id"), "stretch long, doc_id long, first int", _stretches(depth)),
                            "stretches")
    free_shuffles(spark)
    again = materialise(stretches.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("stretch"), "repeated-stretches")
    free_shuffles(spark)
    single = stretches.filter("first >= 0").join(again, "stretch").select("doc_id", "first", F.lit(1).alias("stretches"))
    return materialise(covered.unionByName(single), "covered-stretches")


def _without(depth: int):
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {name: [] for name in ("kept_text", "n_bytes", "n_removed", "n_spans")}
        for text, firsts, counts in zip(utf8_values(batch), batch.column("firsts"), batch.column("counts")):
            change = np.zeros(len(text) + 1, dtype=np.int32)
            if firsts.is_valid:
                first, count = firsts.values.to_numpy(), counts.values.to_numpy()
                np.add.at(change, first, 1)
                np.add.at(change, first + count + depth - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            out["kept_text"].append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
            out["n_bytes"].append(len(text))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        return {"doc_id": batch.column("doc_id"), **out}
    return convert


def _digests(depth: int):
    cut = _without(depth)

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        out = cut(batch)
        return {**out, "kept_sha256": [hashlib.sha256(kept).hexdigest() for kept in out["kept_text"]]}
    return convert


def remove_repeated_passages(docs: DataFrame, depth: int = DEPTH, digest: bool = False) -> DataFrame:
    """Remove every byte covered by a string of `depth` bytes that also starts elsewhere, in the same text or another.

    Reads `doc_id`, which must be unique, and `text`; returns doc_id, n_bytes, n_removed, n_spans (removed
    runs) and `kept_text`, the remaining UTF-8 bytes, or with `digest` their SHA-256 `kept_sha256` instead.
    All occurrences go, the first one too. Texts shorter than `depth`, null ones included, stay whole;
    an empty table gives no rows.
    """
    covers = (repeated_stretches(docs, depth).groupBy("doc_id")
              .agg(F.collect_list("first").alias("firsts"), F.collect_list("stretches").alias("counts")))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, " + ("kept_sha256 string" if digest else "kept_text binary")
    return map_batches(docs.select("doc_id", "text").join(covers, "doc_id", "left"), schema, (_digests if digest else _without)(depth))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of the whole `documents` table without passages of 200 bytes or more that occur again."""
    return remove_repeated_passages(read_documents(spark, root), digest=True)
