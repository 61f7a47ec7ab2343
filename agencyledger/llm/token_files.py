"""Token files: the ids of all documents in compressed blocks, in id order.

The format is patched frame of reference.  Ids are stored in blocks of
``BLOCK``.  A block keeps its minimum, the differences to it in as many bits
as most of them need, and the few that need more in an exception list.  Blocks
are gathered in pages of whole documents; a page lists where each of its
blocks starts, so one document can be read without decoding the rest.

Pages are the rows of a Parquet table.  Spark's writer commits the files of
finished tasks only, so a lost executor leaves no half-written file, and the
table can be in any store that Spark reaches.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agencyledger.llm.tokens import open_tokenizer
from agencyledger.session import ship_package

BLOCK = 1024
PAGE_IDS = 1 << 16
PERCENTILE = 95
HEADER = struct.Struct("<IHBH")  # minimum, ids in the block, bits of a difference, exceptions

PAGE = pa.schema([("part", pa.int32()), ("page", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                  ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                  ("block_starts", pa.list_(pa.int64())), ("body", pa.binary())])


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of ``ids`` (below 2**32) and the byte at which each starts."""
    count = -(-len(ids) // BLOCK)
    grid = np.pad(ids.astype(np.int64), (0, count * BLOCK - len(ids)), mode="edge" if len(ids) else "constant") \
        .reshape(count, BLOCK)
    least = grid.min(axis=1) if count else np.zeros(0, np.int64)
    above = grid - least[:, None]
    needed = np.frexp(above.astype(float))[1]
    place = int(np.ceil(BLOCK * PERCENTILE / 100)) - 1
    widths = np.partition(needed, place, axis=1)[:, place] if count else np.zeros(0, int)
    over = needed > widths[:, None]
    packed: list[bytes] = [b""] * count
    for width in set(widths.tolist()) - {0}:
        rows = np.flatnonzero(widths == width)
        plain = np.where(over[rows], 0, above[rows]).astype(">u4")
        bits = np.unpackbits(plain.view(np.uint8), axis=1).reshape(len(rows), BLOCK, 32)[:, :, 32 - width:]
        for row, body in zip(rows.tolist(), np.packbits(bits.reshape(len(rows), -1), axis=1)):
            packed[row] = body.tobytes()
    out, starts, at = [], [], 0
    for k in range(count):
        size = min(BLOCK, len(ids) - k * BLOCK)
        where = np.flatnonzero(over[k, :size])
        block = HEADER.pack(int(least[k]), size, int(widths[k]), len(where)) + packed[k] \
            + where.astype("<u2").tobytes() + above[k, where].astype("<u4").tobytes()
        starts.append(at)
        out.append(block)
        at += len(block)
    return b"".join(out), starts


def decode_block(body: bytes, at: int) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    least, size, width, extra = HEADER.unpack_from(body, at)
    at += HEADER.size
    packed = BLOCK * width // 8
    bits = np.zeros((BLOCK, 32), np.uint8)
    if width:
        bits[:, 32 - width:] = np.unpackbits(np.frombuffer(body, np.uint8, packed, at)).reshape(BLOCK, width)
    above = np.packbits(bits, axis=1).view(">u4").ravel()[:size].astype(np.int64)
    at += packed
    where = np.frombuffer(body, "<u2", extra, at)
    above[where] = np.frombuffer(body, "<u4", extra, at + 2 * extra)
    return (above + least).astype("<u4")


def _pages(tokenizer_path: str, end_id: int):
    def run(batches):
        tokenizer = open_tokenizer(tokenizer_path)
        part = TaskContext.get().partitionId()
        end = np.array([end_id], tokenizer.dtype).tobytes()
        names, bodies, held, start, page = [], [], 0, 0, 0

        def close():
            body, starts = encode_ids(np.frombuffer(b"".join(bodies), tokenizer.dtype))
            sizes = [len(b) // len(end) for b in bodies]
            return pa.RecordBatch.from_pylist([dict(
                part=part, page=page, start=start, n_ids=held, doc_ids=names, doc_lengths=sizes,
                block_starts=starts, body=body)], schema=PAGE)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = tokenizer.encode(rows.column("text").to_pylist())
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), found):
                    names.append(doc_id)
                    bodies.append(ids + end)
                    held += len(bodies[-1]) // len(end)
                    if held >= PAGE_IDS:
                        yield close()
                        start, page = start + held, page + 1
                        names, bodies, held = [], [], 0
        if names:
            yield close()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", partitions: int | None = None) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new ``folder``.

    Documents are in ascending order of their id, null first; rows of one id
    are in order of their text.  Null texts count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text")) \
        .repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(_pages(tokenizer_path, end_id), "part int, page int, start long, n_ids long, doc_ids array<long>, "
                    "doc_lengths array<long>, block_starts array<long>, body binary") \
        .write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    ship_package(spark)
    pages = spark.read.parquet(folder)
    # One row per written part, so the broadcast and the window are small.
    before = pages.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = pages.join(F.broadcast(before), "part").select(
        "doc_ids", "doc_lengths", "block_starts", "body", (F.col("before") + F.col("start")).alias("start"))
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                ids = np.concatenate([decode_block(row["body"], at) for at in row["block_starts"]])
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    schema=fields)
    return placed.mapInArrow(run, "doc_id long, start long, ids binary")
