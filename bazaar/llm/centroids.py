"""Exact k-means over integer vectors, by dictionaries of distinct subvectors.

Vectors are stored in chunks. Within a chunk the dimensions form blocks, and each block has a
dictionary of its distinct subvectors plus one code for each vector, so nothing is lost. A round
works out the distance from every centroid to every dictionary entry once; a vector's distance
is the sum of what its codes point to. Neighbouring blocks are joined while their common
dictionary stays much smaller than the chunk, so repeated vectors become a few wide entries.

Only centroids and their sums, one number per centroid and dimension, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bazaar.llm.common import map_batches, read_documents, temporary_tables

DIMENSIONS, CLUSTERS, ROUNDS, SCALE, SEED = 64, 8, 10, 1024, 3
CHUNK_ROWS = 1 << 16
ROWS_PER_ENTRY = 4  # blocks are joined while a dictionary entry serves at least so many vectors on average
MOST = 1 << 27  # components up to here have squared distances that fit 64 bits
CHUNK_SCHEMA = "vec_ids array<long>, blocks array<struct<first: int, width: int, entries: binary, codes: binary>>"


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and `vector`, each component x as floor(scale * x), and whether all of them are within MOST.

    Left out are null vectors, those of another length, and those with a null, infinite or NaN component.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).filter((F.size("x") == dimensions) & F.forall("x", finite))
    scaled = F.transform("x", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(2.0 * MOST)), F.lit(-2.0 * MOST))))
    return kept.select("vec_id", scaled.alias("vector")).withColumn("fits", F.forall("vector", lambda x: F.abs(x) <= MOST))


def _blocks(vectors: np.ndarray) -> list[dict[str, object]]:
    """Dictionary-encode the columns, then join neighbouring blocks where that pays."""
    blocks = []
    for column in range(vectors.shape[1]):
        entries, codes = np.unique(vectors[:, column], return_inverse=True)
        blocks.append((column, entries[:, None], codes))
    joined = True
    while joined:
        joined, following, out = False, iter(blocks), []
        for left in following:
            right = next(following, None)
            if right is not None:
                pairs, codes = np.unique(left[2] * len(right[1]) + right[2], return_inverse=True)
                if len(pairs) * ROWS_PER_ENTRY <= len(vectors):
                    left = (left[0], np.hstack((left[1][pairs // len(right[1])], right[1][pairs % len(right[1])])), codes)
                    right, joined = None, True
            out += [left] if right is None else [left, right]
        joined, blocks = joined and len(out) > 1, out
    return [{"first": first, "width": entries.shape[1], "entries": entries.astype("<i4").tobytes(), "codes": codes.astype("<u4").tobytes()}
            for first, entries, codes in blocks]


def encoded(vectors: DataFrame) -> DataFrame:
    """Chunks of up to CHUNK_ROWS vectors with their dictionaries."""
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow = to_arrow_schema(schema)

    def chunk(ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"vec_ids": ids, "blocks": _blocks(np.concatenate(parts))}], schema=arrow)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK_ROWS):
                rows = batch.slice(first, CHUNK_ROWS)
                if len(ids) + rows.num_rows > CHUNK_ROWS:
                    yield chunk(ids, parts)
                    ids, parts = [], []
                ids += rows.column("vec_id").to_pylist()
                parts.append(rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1))
        if ids:
            yield chunk(ids, parts)

    return vectors.select("vec_id", "vector").mapInArrow(run, schema)


def _read_blocks(blocks: list[dict]) -> list[tuple[slice, np.ndarray, np.ndarray]]:
    return [(slice(b["first"], b["first"] + b["width"]), np.frombuffer(b["entries"], dtype="<i4").reshape(-1, b["width"]).astype(np.int64),
             np.frombuffer(b["codes"], dtype="<u4")) for b in blocks]


def nearest(blocks: list[tuple[slice, np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smallest number among equals, and its squared distance."""
    distances = np.zeros((len(centroids), len(blocks[0][2])), dtype=np.int64)
    for own, entries, codes in blocks:
        for number, centroid in enumerate(centroids):
            distances[number] += np.square(entries - centroid[own]).sum(axis=1)[codes]
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(cluster))]


def _sums(chunks: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(cluster, dimension, sum of components, vectors) over all chunks: clusters x dimensions rows."""
    k, dimensions = centroids.shape

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        totals, counts = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for row in batch.column("blocks"):
            blocks = _read_blocks(row.as_py())
            cluster, _ = nearest(blocks, centroids)
            counts += np.bincount(cluster, minlength=k)
            for own, entries, codes in blocks:
                used = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
                totals[:, own] += used @ entries
        return {"cluster": np.repeat(np.arange(k), dimensions), "dimension": np.tile(np.arange(dimensions), k), "total": totals.ravel(), "n": np.repeat(counts, dimensions)}

    parts = map_batches(chunks.select("blocks"), "cluster int, dimension int, total long, n long", convert)
    return parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect()


def _assigned(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        ids, clusters, distances = [], [], []
        for own_ids, blocks in zip(batch.column("vec_ids"), batch.column("blocks")):
            cluster, distance = nearest(_read_blocks(blocks.as_py()), centroids)
            ids += own_ids.as_py()
            clusters.append(cluster)
            distances.append(distance)
        return {"vec_id": ids, "cluster": np.concatenate(clusters), "distance": np.concatenate(distances)}

    return map_batches(chunks, "vec_id long, cluster int, distance long", convert)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE,
                    seed: int = SEED) -> DataFrame:
    """vec_id, cluster and squared distance of every vector in `embedding`, with each cluster's inertia, that of all, and its centroid.

    The first centroids are the vectors whose hash of seed and id is smallest, so a run can be
    repeated. A round moves each centroid to the rounded-down mean of its vectors; an empty cluster
    keeps its centroid. With fewer vectors than clusters there are as many clusters as vectors.
    Repeated rows each count and come back; an empty table gives no rows; other columns are ignored.
    Vectors left out by `integer_vectors` give no row. A vector with a component beyond MOST, whose
    distances fit no 64-bit column, comes back without a cluster and moves no centroid. Inertia is
    null where it doesn't fit.
    """
    spark = vectors.sparkSession
    with temporary_tables(spark) as keep:
        whole = integer_vectors(vectors, dimensions, scale)
        usable = whole.filter("fits")
        start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        first = usable.orderBy(start.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
        chunks = keep(encoded(usable), "vectors")
        centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, dimensions)
        for _ in range(rounds if len(centroids) else 0):
            for cluster, dimension, total, n in _sums(chunks, centroids):
                if n:
                    centroids[cluster, dimension] = int(total) // n
        assigned = keep.result(_assigned(chunks, centroids), "clusters")
    # One row for each cluster.
    inertia = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fitting = lambda n: n if n < 1 << 63 else None
    described = spark.createDataFrame([(i, fitting(inertia.get(i, 0)), fitting(sum(inertia.values())), row.tolist()) for i, row in enumerate(centroids)],
                                      "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    left = whole.filter("not fits").select("vec_id")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid").unionByName(left, allowMissingColumns=True)


def cluster_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the `embeddings` table; centroids also as a digest of their components."""
    out = cluster_vectors(read_documents(spark, root, "embeddings"))
    return out.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
