"""Write a corpus as range-coded token ids, and read the files back.

The output is a Parquet folder. Each row is a frame: whole documents in ascending doc_id
order, coded by `range_coder` in blocks that decode on their own. Spark's writer commits the
files, so a lost executor leaves no half-written output.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bazaar.llm import range_coder
from bazaar.llm.common import map_batches, read_documents, text_column, utf8_values
from bazaar.llm.vocabulary import token_ids, tokenizer_path
from bazaar.session import scratch_folder

END_ID = 2
FRAME_IDS = 1 << 23
BYTES_PER_CALL = 1 << 23  # of texts that are tokenised together, on average
# part: the files' order; start: ids of the same part before the frame.
FRAME_SCHEMA = "part int, start long, n_ids long, doc_ids binary, lengths binary, frame binary"


def _frames(doc_ids: list[int], ids: list[bytes]) -> Iterator[tuple[bytes, bytes, int, bytes]]:
    """One frame, or more where the documents have too many different ids for one."""
    flat = np.frombuffer(b"".join(ids), dtype="<u4")
    if len(ids) > 1 and flat.max() >= range_coder.MOST_IDS and len(np.unique(flat)) > range_coder.MOST_IDS:
        half = len(ids) // 2
        yield from _frames(doc_ids[:half], ids[:half])
        yield from _frames(doc_ids[half:], ids[half:])
    else:
        lengths = np.array([len(own) // 4 for own in ids], dtype="<i8")
        yield np.array(doc_ids, dtype="<i8").tobytes(), lengths.tobytes(), len(flat), range_coder.encode(flat)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, partitions: int | None = None) -> None:
    """Encode `text` of every row with the tokenizers library and write the ids to `path`.

    Each document ends with `end_id`; a null text has that id alone. Documents are dealt out by
    ranges of doc_id and sorted within them; rows that repeat a doc_id stand next to each other,
    ordered by text. `path` must not exist yet. An empty table gives a folder without frames.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = StructType.fromDDL(FRAME_SCHEMA)
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[bytes] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal start
            for own_ids, lengths, n, frame in _frames(doc_ids, ids):
                yield pa.RecordBatch.from_pylist([dict(part=part, start=start, n_ids=n, doc_ids=own_ids, lengths=lengths, frame=frame)], schema=arrow)
                start += n

        for batch in batches:
            step = max(1, BYTES_PER_CALL * batch.num_rows // max(1, batch.nbytes))
            for first in range(0, batch.num_rows, step):
                rows = batch.slice(first, step)
                for doc_id, own in zip(rows.column("doc_id").to_pylist(), token_ids(tokenizer).encode([t.decode() for t in utf8_values(rows)])):
                    doc_ids.append(doc_id)
                    ids.append(own + end)
                    size += len(own) // 4 + 1
                    if size >= FRAME_IDS:
                        yield from flush()
                        doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield from flush()

    rows = docs.select("doc_id", text_column(docs))
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, schema: str, describe: Callable[[np.ndarray], dict[str, object]]) -> DataFrame:
    """Decode the files and return, per document, doc_id, `start` (ids of all documents before it), `n_tokens`,
    and what `describe` makes of its ids, under the columns of `schema`."""
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    own = StructType.fromDDL(schema).fieldNames()

    def decode(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {name: [] for name in ("doc_id", "part", "offset", "n_tokens", *own)}
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in ("part", "start", "doc_ids", "lengths", "frame")}
            ids = range_coder.decode(row["frame"])
            lengths = np.frombuffer(row["lengths"], dtype="<i8")
            ends = np.cumsum(lengths)
            out["doc_id"] += np.frombuffer(row["doc_ids"], dtype="<i8").tolist()
            out["part"] += [row["part"]] * len(lengths)
            out["offset"] += (row["start"] + ends - lengths).tolist()
            out["n_tokens"] += lengths.tolist()
            for first, end in zip((ends - lengths).tolist(), ends.tolist()):
                for name, value in describe(ids[first:end]).items():
                    out[name].append(value)
        return out

    documents = map_batches(frames, f"doc_id long, part int, offset long, n_tokens long, {schema}", decode)
    # One row for each part, of which there are as many as write tasks: small enough for one window and a broadcast.
    totals = frames.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return (documents.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("offset"))
            .select("doc_id", "start", "n_tokens", *own))


def checksum(ids: np.ndarray) -> dict[str, object]:
    return {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}


def token_file_digests(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write `docs` to a new folder below the checkpoint folder, read it back and describe each document."""
    path = scratch_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, path, end_id)
    return read_token_files(docs.sparkSession, path, "ids_crc32 long", checksum)


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the whole `documents` table under the 50k byte-level vocabulary, described from the files."""
    return token_file_digests(read_documents(spark, root), tokenizer_path("byte_bpe_50k.json"))
