"""Hard negatives for training embeddings: near rows of another label, exactly scored.

Scores are inner products of integer vectors.  They are computed in a residue
number system: both matrices are reduced modulo several small primes, multiplied
in single precision, where every sum of such small numbers is exact, and the
signed score is put together from its residues by Chinese remaindering.

The anchors meet all rows block by block: a task holds one block of rows and one
of anchors at a time.  The first turn finds each anchor's positives, the second
the rows of another label whose score lies in the window that a positive sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, stored

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares of the positive, in percent.
WINDOW_PERCENT = (50, 95)
#: Vector components are multiplied by this and rounded down.
SCALE = 256
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 4096
#: Rows of anchors whose scores are held at once.
_TILE = 256
#: Primes of eight bits: products of 1024 residues add up to less than 2^24, which single precision holds exactly.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
_SLICE = 1024

_BLOCK = "ids binary, labels binary, vectors binary, wanted binary"


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return (x + half) % prime - half


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of the rows of two matrices of 64-bit integers; columns that one lacks count as 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    largest = width * max(int(a.max()), -int(a.min())) * max(int(b.max()), -int(b.min()))
    if largest >= 1 << 63:
        raise OverflowError("scores of these vectors may not fit 64 bits; choose a smaller scale")
    primes, reach = [], 1
    while reach <= 2 * largest:
        primes.append(PRIMES[len(primes)])
        reach *= primes[-1]
    digits: list[np.ndarray] = []
    for prime in primes:
        left, right = (_centred(m, prime).astype(np.float32) for m in (a, b))
        residue = np.zeros((len(a), len(b)), np.int32)
        for begin in range(0, width, _SLICE):
            product = left[:, begin:begin + _SLICE] @ right[:, begin:begin + _SLICE].T
            residue = _centred(residue + product.astype(np.int32), prime)
        for digit, earlier in zip(digits, primes):
            residue = _centred((residue - digit) * pow(earlier, -1, prime), prime)
        digits.append(residue)
    # The score in the mixed base of the primes, with signed digits.
    total = np.zeros((len(a), len(b)), np.int64)
    for digit, prime in zip(reversed(digits), reversed(primes)):
        total = total * prime + digit
    return total


def _best(scores: np.ndarray, ids: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Of the positions ``at``, the ``most`` with the highest scores, ties by smaller id."""
    if len(at) > most:
        least = np.partition(scores[at], len(at) - most)[len(at) - most]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


def _block(ids, labels, vectors: pa.Array, scale: int, wanted: np.ndarray) -> list[bytes]:
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(values * scale)
    return [np.asarray(x, np.int64).tobytes() for x in (ids, labels, matrix, wanted)]


def _blocks_of(table: pa.Table, scale: int) -> pa.Table:
    """``table`` as one row; ``positives``, if there, become (anchor's place, positive, score) triples."""
    table = table.combine_chunks()
    column = lambda name: table[name].chunk(0) if table[name].num_chunks else table[name].combine_chunks()
    wanted = [(i, p["id"], p["score"]) for i, found in enumerate(table["positives"].to_pylist()) for p in found] \
        if "positives" in table.column_names else []
    parts = _block(table["id"].to_numpy(), table["label"].to_numpy(), column("vector"), scale, np.array(wanted, np.int64))
    return pa.table({name: pa.array([part], pa.binary()) for name, part in zip(("ids", "labels", "vectors", "wanted"), parts)})


def _row_blocks(rows: DataFrame, scale: int) -> DataFrame:
    """Rows as they lie in their partitions, packed into blocks."""
    def packed(batches):
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                yield from _blocks_of(pa.Table.from_batches([batch.slice(begin, BLOCK_ROWS)]), scale).to_batches()

    return stored(rows.mapInArrow(packed, _BLOCK), "row-blocks")


def _anchor_blocks(anchors: DataFrame, blocks: int, scale: int) -> DataFrame:
    """Anchors dealt evenly over ``blocks`` numbered blocks."""
    def packed(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return _blocks_of(group.drop_columns("number"), scale).append_column("number", pa.array([key[0].as_py()], pa.int32()))

    return stored(anchors.withColumn("number", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                  .groupBy("number").applyInArrow(packed, f"{_BLOCK}, number int"), "anchor-blocks")


def _unpacked(row: dict, end: str = ""):
    ids, labels = (np.frombuffer(row[name + end], np.int64) for name in ("ids", "labels"))
    return ids, labels, np.frombuffer(row["vectors" + end], np.int64).reshape(len(ids), -1)


def _met(row_blocks: DataFrame, anchor_blocks: DataFrame, blocks: int, choose, schema: str) -> DataFrame:
    """What ``choose`` picks, for each block of anchors against each block of rows."""
    def compared(batches):
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, labels, vectors = _unpacked(row)
                anchors, anchor_labels, anchor_vectors = _unpacked(row, "_a")
                wanted = np.frombuffer(row["wanted_a"], np.int64).reshape(-1, 3)
                found = []
                for begin in range(0, len(anchors), _TILE):
                    scores = exact_scores(anchor_vectors[begin:begin + _TILE], vectors)
                    for j, line in enumerate(scores, begin):
                        own = wanted[np.searchsorted(wanted[:, 0], j):np.searchsorted(wanted[:, 0], j, "right")]
                        found += choose(anchors[j], own, line, ids, labels == anchor_labels[j])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(found, np.int64).T], names)

    sides = anchor_blocks.select("number", *(F.col(c).alias(f"{c}_a") for c in ("ids", "labels", "vectors", "wanted")))
    met = row_blocks.drop("wanted").withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return met.join(broadcast_if_small(sides), "number").drop("number").mapInArrow(compared, schema)


def _first(found: DataFrame, keys: list[str], score: str, by: str, most: int, place: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(by))
    return found.withColumn(place, F.row_number().over(order)).where(F.col(place) <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW_PERCENT,
                   scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``is_anchor`` holds.  Their positives are the
    ``positives`` best-scoring other rows of the same label, and each positive
    gets the ``negatives`` best-scoring rows of another label whose score lies in
    the ``window``.  Equal scores are ordered by the smaller id.

    Rows take no part if their id, label or vector is null, or a component is null
    or not finite.  ``id`` and ``label`` are integers.  In vectors of different
    length, missing components count as 0; an empty one scores 0.  Repeated rows
    count as often as they are there, but an anchor id is one anchor (that with
    the smallest label, then vector), and no row with its id is its positive.
    Positives without a negative give no rows.
    """
    low, high = window
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, odd))
    narrow = lambda found, *more: found.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                               F.col(vector).cast("array<double>").alias("vector"), *more)
    anchors = stored(narrow(usable.where(is_anchor)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
                     .select("id", "first.*"), "anchors")
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    row_blocks = _row_blocks(narrow(usable), scale)

    def nearest(anchor, _, scores, ids, same):
        return [(anchor, ids[i], scores[i]) for i in _best(scores, ids, np.flatnonzero(same & (ids != anchor)), positives)]

    def in_window(anchor, wanted, scores, ids, same):
        found = []
        for _, positive, score in wanted.tolist():
            inside = ~same & (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
            found += [(anchor, positive, score, ids[i], scores[i]) for i in _best(scores, ids, np.flatnonzero(inside), negatives)]
        return found

    near = _met(row_blocks, _anchor_blocks(anchors, blocks, scale), blocks, nearest, "anchor_id long, id long, score long")
    own = (_first(near, ["anchor_id"], "score", "id", positives, "place")
           .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    paired = anchors.join(own, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = _met(row_blocks, _anchor_blocks(paired, blocks, scale), blocks, in_window,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives, "rank")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
