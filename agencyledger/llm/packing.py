"""Packing documents into training sequences along a space-filling curve.

Every document's token ids are hashed into a vector, projected to three
dimensions and placed on a Hilbert curve, where nearby documents mostly have
nearby keys.  Documents are range-partitioned and sorted by key and laid end
to end, so a sequence holds neighbours.  A sequence is full at ``length``
tokens; what remains at the end of a range is cut into sequences of powers of
two, which need no padding.

Centre and scale of the projections are those of all documents.  The ranges
come from the keys of a sample, weighed by tokens, that grows with their number.  Ties (copies of one text) are spread by a hash of the document's id.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.llm.tokens import open_tokenizer
from agencyledger.session import checkpoint_root, ship_package

DIMS, BITS, BUCKETS = 3, 10, 512
RANGE_SAMPLE = 100


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (n x dims, below 2**bits) on a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(dims):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap if i else 0
        bit >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[dims - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


@cache
def _directions() -> np.ndarray:
    return np.random.default_rng(5).standard_normal((BUCKETS, DIMS))


def project(ids: np.ndarray) -> np.ndarray:
    """A document's hashed token vector of length one, projected to ``DIMS`` numbers."""
    counts = np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(23), minlength=BUCKETS)
    return (counts / max(np.linalg.norm(counts), 1)) @ _directions()


def curve_keys(points: np.ndarray, spread: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Sort keys: place on the curve, then ``spread`` (32 bits) among equals."""
    squashed = 1 / (1 + np.exp(-1.7 * np.clip((points - centre) / scale, -8, 8)))
    cells = np.minimum((squashed * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
    return (hilbert_keys(cells, BITS) << 32) | spread


def _spread(hashed: Column) -> Column:
    """A 32-bit hash as a number from 0 to 2**31, its smallest value included."""
    return F.abs(hashed.cast("long"))


def _tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids, their projection and what spreads it among equals."""
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       _spread(F.hash(docs[id_col], F.length(docs[text_col]))).alias("spread"))

    def run(batches):
        tokenizer = open_tokenizer(tokenizer_path)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [x + end for x in tokenizer.encode(part.column("text").to_pylist())]
                points = [project(np.frombuffer(x, tokenizer.dtype)).tolist() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("spread"), pa.array(points, pa.list_(pa.float64())),
                     pa.array(ids, pa.binary())], ["doc_id", "spread", "point", "ids"])
    return rows.mapInArrow(run, "doc_id long, spread long, point array<double>, ids binary")


def _keys(batch: pa.RecordBatch, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    points = np.array(batch.column("point").to_pylist(), float).reshape(-1, DIMS)
    return curve_keys(points, batch.column("spread").to_numpy(), centre, scale)


def _fit(tokenized: DataFrame, ranges: int):
    """Centre and scale of all projections and the bounds of equal shares of tokens."""
    measures = [f(F.col("point")[k]) for f in (F.avg, F.stddev_pop) for k in range(DIMS)]
    total, *found = tokenized.agg(F.count("*"), *measures).first()
    if not total:
        return np.zeros(DIMS), np.ones(DIMS), np.zeros(0, np.int64)
    centre, scale = np.array(found[:DIMS]), np.maximum(found[DIMS:], 1e-9)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_keys(batch, centre, scale)), batch.column("weight")],
                                             ["key", "weight"])
    seen = tokenized.sample(False, min(1.0, RANGE_SAMPLE * ranges / total), 3) \
        .select("spread", "point", F.length("ids").cast("long").alias("weight")) \
        .mapInArrow(run, "key long, weight long").toArrow()
    if not seen.num_rows:
        return centre, scale, np.zeros(0, np.int64)
    keys, weights = [seen.column(c).to_numpy() for c in ("key", "weight")]
    order = np.argsort(keys, kind="stable")
    filled = np.cumsum(weights[order].astype(float))
    cuts = np.searchsorted(filled, filled[-1] * np.arange(1, ranges) / ranges)
    return centre, scale, np.unique(keys[order][cuts])


class _Packer:
    """Lays documents end to end; holds only the open sequence."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[tuple] = []
        self.fill = 0

    def add(self, doc_id, ids: np.ndarray):
        start = 0
        while start < len(ids):
            take = min(self.length - self.fill, len(ids) - start)
            self.open.append((doc_id, start, ids[start:start + take], len(ids)))
            self.fill += take
            start += take
            if self.fill == self.length:
                yield from self._close(self.length)

    def _close(self, size: int):
        """Write the first ``size`` open tokens as one sequence."""
        offset = 0
        while offset < size:
            doc_id, start, ids, total = self.open.pop(0)
            take = min(len(ids), size - offset)
            yield (doc_id, start, take, total, self.next_id, offset, ids[:take].tobytes())
            if take < len(ids):
                self.open.insert(0, (doc_id, start + take, ids[take:], total))
            offset += take
        self.fill -= size
        self.next_id += 1

    def finish(self):
        while self.fill:
            yield from self._close(1 << int(math.log2(self.fill)))


PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Cut all documents into pieces and place these in sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit).  A document is its
    ids followed by ``end_id``; null counts as empty.  Repeated rows are packed
    as often as they occur.  Sequences shorter than ``length`` hold a power of
    two of tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # Kept once, since the measures, the sample and the packing all read it.
    tokenized = _tokenized(docs, tokenizer_path, end_id, id_col, text_col).checkpoint()
    centre, scale, bounds = _fit(tokenized, count)
    wide = open_tokenizer(tokenizer_path).dtype

    def place(batches):
        for batch in batches:
            keys = _keys(batch, centre, scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys),
                 pa.array(np.searchsorted(bounds, keys, side="right").astype(np.int32)), batch.column("ids")],
                ["doc_id", "key", "range", "ids"])

    def run(batches):
        packer, current = None, None
        def out(pieces):
            rows = list(pieces)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE) \
                if rows else pa.RecordBatch.from_pylist([], schema=PIECE)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, pieces = batch.slice(at, 500), []
                for doc_id, number, ids in zip(*[part.column(c).to_pylist() for c in ("doc_id", "range", "ids")]):
                    if number != current:
                        if packer:
                            pieces.extend(packer.finish())
                        packer, current = _Packer(length, number << 40), number
                    pieces.extend(packer.add(doc_id, np.frombuffer(ids, wide).astype("<u4")))
                yield out(pieces)
        if packer:
            yield out(packer.finish())

    return tokenized.mapInArrow(place, "doc_id long, key long, range int, ids binary") \
        .repartitionById(count, F.col("range")).sortWithinPartitions("range", "key", "doc_id") \
        .select("doc_id", "range", "ids") \
        .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                         "ids binary")
