"""Near-duplicate vectors through a pivot-permutation index.

A few vectors serve as reference points (pivots).  Each vector is described by
its nearest pivots in order; near vectors see nearly the same ones.  An inverted
list is kept for every pair of pivots, so two vectors on one list share at least
two of their nearest pivots, and only those are compared, in double precision.

No two pivots are near each other, so a large group of near vectors has one or few
of them and its members still agree on the others.  The number of pivots grows with
the square root of the number of vectors, which keeps an average list short at any
size, and the number that describes a vector grows with the logarithm of that.  A long list, the mark of a large group
of near copies, is dealt in blocks to many tasks, each of which compares two
blocks and returns counts and a spanning forest, never the pairs.  Exact copies
are one entry throughout.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, isqrt, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import stored

SIMILAR = 0.93
#: Pivots that describe a vector while there are up to ``FEW_PIVOTS``; one more each time their number grows fourfold.
NEAREST = 6
FEW_PIVOTS = 224
BLOCK_ROWS = 200
_FOUND = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), T.StructField("links", T.LongType())])


def usable(embedding: Column) -> Column:
    """True for vectors with a direction: finite, not null and not all zero."""
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x)
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, count: int, similar: float = SIMILAR) -> np.ndarray:
    """Unit vectors with cosines under ``similar``, from the ``count`` whose hash is smallest: about the square root of all rows."""
    drawn = vectors.orderBy(F.xxhash64("h1", "h2"), "item").limit(count).select("embedding").toArrow()
    # Vectors of another length than most are compared with each other alone.
    rows = [np.asarray(v, float) for v in drawn["embedding"].to_pylist()]
    widths = [len(v) for v in rows]
    width = max(set(widths), key=widths.count, default=0)
    usual = [v / np.linalg.norm(v) for v in rows if len(v) == width]
    chosen, n = np.empty((len(usual), width)), 0
    for v in usual:
        if not (chosen[:n] @ v >= similar).any():
            chosen[n] = v
            n += 1
    return chosen[:n]


def _nearest(pivots: np.ndarray, nearest: int):
    """For each vector, its nearest pivots by their numbers, in rising order."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def described(vectors: pa.Array) -> pa.Array:
        out = []
        for begin in range(0, len(vectors), 4096):
            part = vectors.slice(begin, 4096).to_pylist()
            fit = [i for i, v in enumerate(part) if len(v) == pivots.shape[1]]
            seen: list = [list(range(min(nearest, max(2, len(pivots)))))] * len(part)
            if fit and len(pivots) > nearest:
                closeness = np.array([part[i] for i in fit], float) @ pivots.T
                for i, row in zip(fit, np.sort(np.argpartition(-closeness, nearest, axis=1)[:, :nearest], axis=1).tolist()):
                    seen[i] = row
            out += seen
        return pa.array(out, pa.list_(pa.int32()))

    return described


def _compare(block: np.ndarray, between: bool, units: np.ndarray, pivots: np.ndarray, pair: tuple[int, int], weights: np.ndarray, similar: float):
    """Links within one list, or between its two blocks: (counts, root) per row.

    A pair of vectors is counted only on the first list that both are on.
    """
    linked = units @ units.T >= similar
    np.fill_diagonal(linked, False)
    if between:  # one of the two blocks may be empty
        linked &= block[:, None] != block[None, :]
    counts = np.zeros(len(units), np.int64)
    left, right = np.nonzero(linked)
    for begin in range(0, len(left), 100_000):
        i, j = left[begin:begin + 100_000], right[begin:begin + 100_000]
        shared = (pivots[i][:, :, None] == pivots[j][:, None, :]).any(axis=2)
        first = np.cumsum(shared, axis=1) * shared
        low = pivots[i][np.arange(len(i)), (first == 1).argmax(axis=1)]
        high = pivots[i][np.arange(len(i)), (first == 2).argmax(axis=1)]
        own = (low == pair[0]) & (high == pair[1])
        np.add.at(counts, i[own], weights[j[own]])
    root = np.arange(len(units))
    while True:
        near = np.where(linked, root[None, :], len(root)).min(axis=1)
        lower = np.minimum(root, near)
        if (lower == root).all():
            return counts, root
        root = lower


def _links(similar: float):
    def compared(batches):
        """Rows come sorted by list and pair of blocks; one such group is held at a time."""
        held: list[pa.RecordBatch] = []

        def finish(table: pa.Table):
            rows = {name: table[name].to_numpy() for name in ("item", "copies", "block", "other", "low", "high")}
            width = np.array([len(v) for v in table["embedding"]])
            for size in np.unique(width):
                at = np.flatnonzero(width == size)
                if len(at) < 2:
                    continue
                part = table.take(pa.array(at))
                units = part["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                pivots = np.array(part["pivots"].to_pylist())
                counts, root = _compare(rows["block"][at], rows["block"][0] != rows["other"][0], units, pivots, (rows["low"][at[0]], rows["high"][at[0]]),
                                        rows["copies"][at], similar)
                items = rows["item"][at]
                keep = (counts > 0) | (root != np.arange(len(at)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items[keep]), pa.array(items[root][keep]), pa.array(counts[keep])], _FOUND.names)

        for batch in batches:
            names = np.stack([batch[c].to_numpy() for c in ("list", "tile")], axis=1)
            cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1), len(batch)]
            for begin, end in zip(cuts, cuts[1:]):
                if held and (held[-1]["list"][-1].as_py(), held[-1]["tile"][-1].as_py()) != tuple(names[begin].tolist()):
                    yield from finish(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(begin, end - begin))
        if held:
            yield from finish(pa.Table.from_batches(held))

    return compared


def near_vectors(vectors: DataFrame, similar: float = SIMILAR, nearest: int = NEAREST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal labels are linked if their cosine is ``similar`` or more.
    ``n_links`` counts the other rows that a row is linked with, repeated rows
    among them; ``component_id`` is the smallest id that links reach.  Rows with
    a null label or without a usable vector are linked with nothing, and vectors
    of different lengths never are.  A row with a null id is kept only if no row
    with an id is linked to it.  Other columns are not carried.
    """
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("item"), "vec_id", F.col("label").cast("string").alias("label"),
        F.when(usable(F.col("embedding")) & F.col("label").isNotNull(), F.col("embedding")).alias("embedding"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("h1"), F.xxhash64(F.lit(2), "embedding", "label").alias("h2")), "vectors")
    same = stored(rows.where("embedding is not null").groupBy("h1", "h2")
                  .agg(F.min("item").alias("first"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "copies")
    entries = stored(rows.select("item", "label", "embedding", "h1", "h2")
                     .join(same.select(F.col("first").alias("item"), "copies"), "item"), "entries")
    pivots = choose_pivots(entries, max(64, isqrt(entries.count())), similar)
    nearest += max(0, ceil(log(max(1, len(pivots)) / FEW_PIVOTS, 4)))

    pairs = F.array(*(F.struct(F.get("pivots", F.lit(i)).alias("low"), F.get("pivots", F.lit(j)).alias("high"))
                      for i, j in combinations(range(nearest), 2)))
    described = stored(entries.withColumn("pivots", _nearest(pivots, nearest)("embedding")), "described")
    lists = (described.select("item", "label", "copies", "pivots", F.explode(pairs).alias("p"))
             .where("p.low is not null and p.high is not null")
             .select("item", "copies", "pivots", "p.*", F.xxhash64("label", "p.low", "p.high").alias("list")))
    sizes = stored(lists.groupBy("list").count().where("count > 1")
                   .select("list", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")), "list-sizes")
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    dealt = (lists.join(sizes, "list").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("tile", F.least("block", "other").cast("long") * F.col("blocks") + F.greatest("block", "other")))
    found = stored(dealt.join(described.select("item", "embedding"), "item").repartition("list", "tile")
                   .sortWithinPartitions("list", "tile")
                   .select("list", "tile", "item", "copies", "block", "other", "low", "high", "pivots", "embedding")
                   .mapInArrow(_links(similar), _FOUND), "links")

    groups = stored(connected_components(found), "groups")
    counted = stored(
        same.join(found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("others")), "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .withColumn("component", F.coalesce("component", "first")), "counted")
    smallest = stored(counted.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    known = stored(counted.join(smallest, "component").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id"), "known")
    linked = rows.where("embedding is not null").join(known, ["h1", "h2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
