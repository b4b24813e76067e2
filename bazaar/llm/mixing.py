"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random hash. A source's target is met by whole copies of
the source plus the documents whose hash lies below a threshold. The threshold comes from a
histogram of words per hash bucket; only the bucket in which the budget runs out is split
further, 1,024 ways a pass, until it holds a single hash. A larger budget gives a higher
threshold, so the selections are nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.common import materialise, read_documents
from bazaar.plans.ranking import global_positions

BUCKET_BITS = 10
HASH_BITS = 60
SALTS = 64  # rows of one source are joined with its threshold under so many keys


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash() -> Column:
    """A document's place in [0, 2^60), fixed by its doc_id."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_copies: int) -> DataFrame:
    """Add `target` to (source, source_size).

    Sources take `weights` in turn, by code point with null last. A target stops at `max_copies`
    times its source's size; what is left over is shared out again by weight.
    """
    placed = global_positions(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    weighed = materialise(placed.select("source", "source_size", weight.alias("weight"),
                                        (F.col("source_size") * F.lit(float(max_copies))).alias("most")), "source-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while True:  # each pass adds capped sources or is the last
        full = F.col("weight") * F.lit(rate) > F.col("most")
        row = weighed.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                          F.count(F.when(full, 1))).first()
        if row[2] == capped or not row[1]:
            break
        capped, rate = row[2], (total * budget_share - row[0]) / row[1]
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * F.lit(rate)).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole `copies`, and the `threshold` below which a document counts once more.

    `rows` has source, size and hash.
    """
    open_ = (targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                .otherwise(0).cast("long"))
             .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
             .withColumn("threshold", F.lit(0).cast("long")))
    current = materialise(open_, "mix-thresholds")
    for level in range(HASH_BITS // BUCKET_BITS):
        shift = HASH_BITS - BUCKET_BITS * (level + 1)
        prefix = F.shiftright("hash", shift + BUCKET_BITS)
        # Only documents in a source's boundary bucket take part; the key holds the bucket as well.
        edge = current.select(F.col("source").alias("s"), F.shiftright("threshold", shift + BUCKET_BITS).alias("p"))
        inside = rows if level == 0 else rows.join(edge, rows["source"].eqNullSafe(edge["s"]) & (prefix == edge["p"]), "left_semi")
        buckets = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        upto = Window.partitionBy("source").orderBy("bucket")  # at most 1,024 rows for each source
        summed = buckets.withColumn("upto", F.sum("words").over(upto)).alias("b")
        met = summed.join(current.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s")))
        # The first bucket that the remaining budget cannot hold whole is the boundary.
        boundary = (met.filter(F.col("upto") > F.col("left")).groupBy("s")
                    .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("below"), "words", "n")).alias("m")))
        current = materialise(
            current.join(boundary, current["source"].eqNullSafe(boundary["s"]), "left")
            .select("source", "source_size", "target", "copies",
                    F.when(F.col("m").isNull(), F.lit(0.0)).otherwise(F.col("left") - F.col("m.below")).alias("left"),
                    F.when(F.col("m").isNull(), F.when(F.lit(level == 0), F.lit(1 << HASH_BITS)).otherwise(F.col("threshold")))
                    .otherwise(F.shiftleft(F.col("m.bucket"), shift)).cast("long").alias("threshold"),
                    F.coalesce("m.words", F.lit(0)).alias("edge_words"), F.coalesce("m.n", F.lit(0)).alias("edge_n"),
                    F.lit(shift).alias("shift")), "mix-thresholds")
        if current.filter("edge_n > 1").isEmpty():
            break
    # One document, or documents with the same hash, is left: it goes in if that comes nearer to the target.
    nearer = (F.col("edge_n") > 0) & (F.col("edge_words") <= 2 * F.col("left"))
    width = F.lit(1).cast("long") * F.expr("shiftleft(1L, shift)")
    return current.select("source", "source_size", "target", "copies",
                          (F.col("threshold") + F.when(nearer, width).otherwise(0)).alias("threshold"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), budget_share: float = 1.0, max_copies: int = 3) -> DataFrame:
    """Per source: `source_size` and `target` in words, whole `copies`, and the hash `threshold` for one more."""
    rows = materialise(docs.select("source", word_count(docs["text"]).alias("size"), _hash().alias("hash")), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _thresholds(rows, source_targets(sizes, weights, budget_share, max_copies))


def apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `_mix_copies` (how often a document is taken), `_mix_source_size` and `_mix_target` to `docs`."""
    salted = plan.select(F.col("source").alias("_mix_source"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_mix_salt"),
                         F.col("copies").alias("_mix_whole"), F.col("threshold").alias("_mix_threshold"),
                         F.col("source_size").alias("_mix_source_size"), F.col("target").alias("_mix_target"))
    same = docs["source"].eqNullSafe(salted["_mix_source"]) & ((_hash() % SALTS).cast("int") == salted["_mix_salt"])
    taken = F.col("_mix_whole") + (_hash() < F.col("_mix_threshold")).cast("long")
    return docs.join(salted, same).withColumn("_mix_copies", taken).drop("_mix_source", "_mix_salt", "_mix_whole", "_mix_threshold")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target and taken, in words.

    Options are those of `mixing_plan`. The choice depends on doc_id alone, so reruns agree, and
    rows that repeat a doc_id are taken or left together. A null text has size 0, a null source is
    a source of its own, sources without words have target 0, and an empty table gives no rows.
    """
    narrow = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    return (apply_plan(narrow, mixing_plan(docs, **options))
            .select("doc_id", "size", F.col("_mix_source_size").alias("source_size"), F.col("_mix_target").alias("target"),
                    (F.col("size") * F.col("_mix_copies")).alias("taken")))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that the mix takes, each as often as it is taken."""
    taken = apply_plan(docs, mixing_plan(docs, **options)).filter("_mix_copies > 0")
    repeated = taken.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_mix_copies"))))
    return repeated.select(*[repeated[c] for c in docs.columns])


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole `documents` table: weights 1, 2, 3 in turn, all words as budget, three copies at most."""
    return mix_documents(read_documents(spark, root))
