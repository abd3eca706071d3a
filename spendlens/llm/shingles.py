"""Groups of texts whose word shingles overlap, at any size of group.

A text is the set of its distinct runs of five words.  Its signature comes from
one-permutation hashing: the hashes of the set fall into bins, each bin keeps
its smallest, and an empty bin borrows from a full one that is picked by hashing
the bin's number, alike for all texts (optimal densification).  Bands of the
signature are buckets.  Equal sets are one member throughout, however many texts
have them.

Members of a bucket meet in stars.  First each is compared with a centre: the
member that shares buckets with the most others, as an original does among its
edited copies.  What is still apart then looks for centres of its own: in each
turn, every member outside the largest group of its bucket is compared with the
few members of other groups whose signatures are nearest to its own.  Members
that had no more candidates than that are done, and the next turn only looks at
the buckets of the others.  When a turn adds no link, those are compared by their
full sets with all of their buckets, so that no link is left out; those tasks hand on only links that join two groups, never the pairs
they compared.  Pairs are first judged by their signatures, and linked only if
their full sets overlap enough.
"""

from __future__ import annotations

from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import broadcast_if_small, scratch_path, stored, temporary_tables

WORDS = 5
SIMILAR_PERCENT = 75
#: Members of a bucket that one task compares with as many others.
BLOCK_ROWS = 4000
#: Shingles of those members, where full sets are compared.
BLOCK_SHINGLES = 1 << 21
#: Members that one is compared with in a turn before the last; None compares all that can be similar at once.
NEAREST = 8
#: Pairs of members that a task compares at once.
PAIRS_HELD = 1 << 16
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
SIGNED = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
    T.StructField("buckets", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])
_LINK = T.StructType([T.StructField("a", T.BinaryType()), T.StructField("b", T.BinaryType())])
_NEAR = T.StructType([T.StructField("item", T.BinaryType()), T.StructField("centre", T.BinaryType()), T.StructField("share", T.DoubleType())])


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The sets of many texts: sorted 64-bit hashes of distinct shingles, one text after another, and where each begins.

    A to Z count as lower case; words are separated by ASCII white space.  A text
    of fewer than five words is one shingle, one without words has none.
    """
    words = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    runs = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum())
    begins = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(np.cumsum(counts) - counts - begins[:-1], runs) + np.arange(begins[-1])
    width = np.repeat(np.minimum(counts, WORDS), runs)
    total = width.astype(np.uint64)
    short = np.flatnonzero(width < WORDS)
    for i, weight in enumerate(_WEIGHTS):
        part = mixed(hashes + weight) * weight
        at = first + i
        if len(short):
            at[short] = np.minimum(at[short], len(part) - 1)
            part = part[at]
            part[short[width[short] <= i]] = 0
            total += part
        else:
            total += part[at]
    total = mixed(total)
    for a, b in pairwise(begins.tolist()):
        total[a:b].sort()
    fresh = np.ones(len(total), bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[begins[:-1][runs > 0]] = True
    return total[fresh], np.concatenate([[0], np.cumsum(fresh)])[begins].astype(np.int32)


@cache
def _borrowed(bins: int) -> np.ndarray:
    """For each turn and bin, the bin to borrow from."""
    return (mixed(np.arange(64 * bins, dtype=np.uint64) + np.uint64(1)) % np.uint64(bins)).astype(int).reshape(64, bins)


def signatures(hashes: np.ndarray, begins: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash of each bin, one row per set; ``bins`` is a power of two."""
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = owner * bins + (hashes >> np.uint64(65 - bins.bit_length())).astype(int)
    smallest = np.flatnonzero(np.diff(place, prepend=-1))  # hashes are sorted, so bins are too
    filled = place[smallest]
    found, full = np.zeros(len(sizes) * bins, np.uint64), np.zeros(len(sizes) * bins, bool)
    found[filled], full[filled] = hashes[smallest], True
    empty = np.flatnonzero(~full & np.repeat(sizes > 0, bins))
    for turn in _borrowed(bins):
        source = empty - empty % bins + turn[empty % bins]
        hit = full[source]
        found[empty[hit]] = found[source[hit]]
        empty = empty[~hit]
    found[empty] = hashes[begins[empty // bins]]  # nearly all bins are empty: they borrow the smallest hash
    return found.reshape(len(sizes), bins)


def band_keys(signed: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """For each signature, one bucket key per band of ``rows`` bins."""
    parts = signed[:, :bands * rows].reshape(-1, bands, rows)
    key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(parts), 1))
    for i in range(rows):
        key = mixed(key * _WEIGHTS[0] + parts[:, :, i])
    return key.view(np.int64)


def portions(texts: pa.Array):
    """The texts in lists of about a megabyte, so that memory doesn't grow with a batch."""
    portion, held = [], 0
    for text in texts:
        portion.append(text.as_py())
        held += len(portion[-1] or "")
        if held >= 1 << 20 or len(portion) >= 4096:
            yield portion
            portion, held = [], 0
    if portion or not len(texts):
        yield portion


def _signer(bands: int, rows: int):
    bins = 1 << (bands * rows - 1).bit_length()

    @F.arrow_udf(SIGNED)
    def signed(texts: pa.Array) -> pa.Array:
        parts = []
        for portion in portions(texts):
            hashes, begins = shingle_sets(portion)
            sizes = np.diff(begins).astype(np.int64)
            keys = [xxhash.xxh128_digest(hashes[a:b]) if b > a else None for a, b in pairwise(begins)]
            found = signatures(hashes, begins, bins)
            buckets = pa.ListArray.from_arrays(
                np.arange(0, (len(sizes) + 1) * bands, bands, dtype=np.int32), band_keys(found, bands, rows).ravel())
            ends = np.arange(0, (len(sizes) + 1) * bins, bins, dtype=np.int32)
            sketches = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(found.astype(np.uint8))])  # the low byte of each bin
            parts.append(pa.StructArray.from_arrays([pa.array(sizes), pa.array(keys, pa.binary()), buckets, sketches], SIGNED.names))
        return pa.concat_arrays(parts)

    return signed


@F.arrow_udf(T.ArrayType(T.LongType()))
def _full_set(texts: pa.Array) -> pa.Array:
    found = [shingle_sets(portion) for portion in portions(texts)]
    return pa.concat_arrays([pa.ListArray.from_arrays(begins, hashes.view(np.int64)) for hashes, begins in found])


def _needed(least: float, sizes: np.ndarray, bins: int) -> np.ndarray:
    """The share of equal bins that a pair of similarity ``least`` nearly always reaches.

    It lies five standard deviations below, with half of the bins or shingles
    counted as independent; for sets of few shingles it is below 0.
    """
    return least - 5 * np.sqrt(least * (1 - least) / (np.minimum(sizes, bins) / 2))


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _can_be_similar(percent: int):
    @F.arrow_udf(T.BooleanType())
    def judged(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        left, right = _sketches(a), _sketches(b)
        return pa.array((left == right).mean(axis=1) >= _needed(percent / 100, sizes.to_numpy(), left.shape[1]))

    return judged


class _Corpus:
    """Texts and their distinct sets: ``sets`` has (item, text_key, size, sketch), ``item`` being the digest of a set."""

    def __init__(self, texts: DataFrame, sets: DataFrame, percent: int):
        self.texts, self.sets, self.percent = texts, sets, percent

    def _joined(self, edges: DataFrame, rows: DataFrame, value: str) -> DataFrame:
        """``edges`` (item, centre) with ``value`` of both ends; the narrow edges travel to the wide rows."""
        side = lambda end: rows.select(F.col("item").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in (value, "size")])
        ends = broadcast_if_small(stored(edges.select(F.col("centre")).distinct(), "centres"))
        return side("item").join(broadcast_if_small(edges), "item").join(side("centre").join(ends, "centre", "left_semi"), "centre")

    def full_sets(self, items: DataFrame) -> DataFrame:
        """(item, size, shingles) of the stored ``items``."""
        keys = broadcast_if_small(stored(self.sets.join(broadcast_if_small(items), "item").select("item", "size", "text_key"), "text-keys"))
        # Any text of a set gives the set; rows that repeat a text are dropped before they are read as shingles.
        whole = self.texts.select(text_key().alias("text_key"), "text").join(keys, "text_key").dropDuplicates(["item"])
        return stored(whole.select("item", "size", _full_set("text").alias("shingles")), "shingles")

    def linked(self, edges: DataFrame) -> DataFrame:
        """(a, b) of the stored ``edges`` (item, centre) whose full sets overlap enough."""
        near = self._joined(edges, self.sets, "sketch")
        fit = F.least("size_item", "size_centre") * 100 >= F.greatest("size_item", "size_centre") * self.percent
        judged = _can_be_similar(self.percent)("sketch_item", "sketch_centre", F.least("size_item", "size_centre"))
        possible = stored(near.where(fit).where(judged).select("item", "centre"), "possible-edges")
        ends = stored(possible.select(F.explode(F.array("item", "centre")).alias("item")).distinct(), "ends")
        full = self.full_sets(ends)
        shared = F.size(F.array_intersect("shingles_item", "shingles_centre"))
        union = F.col("size_item") + F.col("size_centre") - shared
        return stored(self._joined(possible, full, "shingles").where(100 * shared >= self.percent * union)
                      .select(F.col("item").alias("a"), F.col("centre").alias("b")), "links")


def text_key():
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _stars(members: DataFrame) -> DataFrame:
    """(item, centre) for each member and the heaviest of the centres of its buckets."""
    centres = members.groupBy("bucket").agg(F.max(F.struct("weight", "item")).alias("top"))
    return (members.join(stored(centres, "centres"), "bucket").where(F.col("item") != F.col("top.item"))
            .groupBy("item").agg(F.max("top")["item"].alias("centre")))


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with their ``group``, of the buckets that have more than one, and the number ``n`` of members there."""
    grouped = members.join(broadcast_if_small(groups), F.col("item") == F.col("node"), "left")
    known = grouped.select("bucket", "item", "size", F.coalesce("component", "item").alias("group"))
    hashed = F.xxhash64("group")
    divided = (known.groupBy("bucket").agg(F.min(hashed).alias("low"), F.max(hashed).alias("high"), F.count("*").alias("n"))
               .where("low < high").select("bucket", "n"))
    return known.join(broadcast_if_small(stored(divided, "mixed-buckets")), "bucket")


def _around(members: DataFrame, asking: DataFrame) -> DataFrame:
    """``members`` of the buckets that have any of the stored ``asking``."""
    buckets = stored(members.join(broadcast_if_small(asking), "item", "left_semi").select("bucket").distinct(), "asking-buckets")
    return stored(members.join(broadcast_if_small(buckets), "bucket", "left_semi"), "met")


def _nearest(percent: int, most: int | None):
    """For members outside the largest group of their tile, those of other groups with the nearest signatures."""
    least = percent / 100

    def finish(table: pa.Table, begins: np.ndarray):
        """The candidates in whole tiles, which begin at ``begins``."""
        item, size, block = table["item"].combine_chunks(), table["size"].to_numpy(), table["block"].to_numpy()
        group = table["group"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        sketch = _sketches(table["sketch"])
        needed, rows = _needed(least, size, sketch.shape[1]), np.diff(np.append(begins, len(size)))
        tile = np.repeat(np.arange(len(begins)), rows)
        _, part, members = np.unique(tile * len(size) + group, return_inverse=True, return_counts=True)
        outside = np.ones(len(size), bool)
        order = np.lexsort((part, -members[part], tile))  # the largest group of each tile comes first
        outside[order] = part[order] != np.repeat(part[order[begins]], rows)
        # In a tile of two blocks, members meet those of the other one.
        second = block != np.repeat(block[begins], rows)
        split = np.repeat(begins + rows - np.add.reduceat(second, begins, dtype=np.int64), rows)
        low, high = np.repeat(begins, rows), np.repeat(begins + rows, rows)
        low, high = np.where(second | (split == high), low, split), np.where(second, split, high)
        asking = np.flatnonzero(outside)
        counts = (high - low)[asking]
        ends = np.cumsum(counts)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PAIRS_HELD)))
        for a, b in pairwise([*cuts.tolist(), len(asking)]):
            n = counts[a:b]
            one = np.repeat(asking[a:b], n)
            other = np.arange(n.sum()) + np.repeat(low[asking[a:b]] - np.cumsum(n) + n, n)
            fit = (group[other] != group[one]) & (np.minimum(size[other], size[one]) >= least * np.maximum(size[other], size[one]) - 1e-6)
            one, other = one[fit], other[fit]
            share = np.count_nonzero(sketch[other] == sketch[one], axis=1) / sketch.shape[1]
            near = np.flatnonzero(share >= np.minimum(needed[other], needed[one]))
            near = near[np.lexsort((-share[near], one[near]))]
            one, other, share = one[near], other[near], share[near]
            if most is not None:
                fresh = np.flatnonzero(np.diff(one, prepend=-1))
                kept = np.arange(len(one)) - np.repeat(fresh, np.diff(np.append(fresh, len(one)))) < most
                one, other, share = one[kept], other[kept], share[kept]
            if len(one):
                yield pa.RecordBatch.from_arrays([item.take(pa.array(one)), item.take(pa.array(other)), pa.array(share)], _NEAR.names)

    def compared(batches):
        """Rows come sorted by bucket, tile and block; the last tile is held until it is whole."""
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held else table
            names = np.stack([table[c].to_numpy() for c in ("bucket", "tile")], axis=1)
            begins = np.concatenate([[0], np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1])
            if len(begins) > 1:
                yield from finish(table.slice(0, begins[-1]), begins[:-1])
            held = table.slice(begins[-1])
        if held:
            yield from finish(held, np.zeros(1, np.int64))

    return compared


def _own_centres(apart: DataFrame, sets: DataFrame, percent: int, most: int | None, block_rows: int) -> DataFrame:
    """(item, centre) for the members that are still apart and those nearest to them, over all buckets they share."""
    dealt = (apart.withColumn("blocks", F.ceil(F.col("n") / block_rows).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("tile", F.least("block", "other").cast("long") * F.col("blocks") + F.greatest("block", "other")))
    near = (dealt.join(sets.select("item", "size", "sketch"), "item").repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", "block")
            .select("bucket", "tile", "block", "item", "group", "size", "sketch").mapInArrow(_nearest(percent, most), _NEAR).distinct())
    if most is None:
        return near
    order = Window.partitionBy("item").orderBy(F.desc("share"), "centre")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


class _Block:
    """Members of a bucket, and the groups that links have joined there."""

    def __init__(self, percent: int):
        self.percent, self.numbers, self.joined, self.parts = percent, {}, np.zeros(0, int), []

    def _numbered(self, groups: pa.Array) -> np.ndarray:
        found = np.array([self.numbers.setdefault(g, len(self.numbers)) for g in groups.to_pylist()], int)
        self.joined = np.append(self.joined, np.arange(len(self.joined), len(self.numbers)))
        return found

    def _read(self, rows: pa.RecordBatch) -> tuple:
        lists = rows["shingles"]
        return (rows["item"].to_pylist(), self._numbered(rows["group"]), _sketches(rows["sketch"]),
                lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy()).astype(np.int64))

    def add(self, rows: pa.RecordBatch):
        self.parts.append(self._read(rows))

    def links(self, rows: pa.RecordBatch):
        """(a, b) for each of ``rows`` and a similar member of every group that isn't joined with its own yet."""
        if len(self.parts) > 1:
            self.parts = [(sum((p[0] for p in self.parts), []), *(np.concatenate(c) for c in list(zip(*self.parts))[1:]))]
        names, groups, sketches, shingles, sizes = self.parts[0]
        begins = np.cumsum(sizes) - sizes
        least, needed = self.percent / 100, _needed(self.percent / 100, sizes, sketches.shape[1])
        items, own, asked, sets, lengths = self._read(rows)
        for item, number, sketch, end, size in zip(items, own, asked, np.cumsum(lengths), lengths):
            fit = (self.joined[groups] != self.joined[number]) & (np.minimum(sizes, size) >= least * np.maximum(sizes, size) - 1e-6)
            at = np.flatnonzero(fit)
            at = at[(sketches[at] == sketch).mean(axis=1) >= np.minimum(needed[at], _needed(least, size, len(sketch)))]
            if not len(at):
                continue
            mine = sets[end - size:end]
            # Shingles are first told by their low bits, which can only add to what is shared.
            low = np.uint64((1 << min(max(16, int(size * 64).bit_length()), 24)) - 1)
            there = np.zeros(int(low) + 1, bool)
            there[mine & low] = True
            first = np.cumsum(sizes[at]) - sizes[at]
            whole = shingles[np.arange(sizes[at].sum()) + np.repeat(begins[at] - first, sizes[at])]
            most = np.add.reduceat(there[whole & low], first, dtype=np.int64)
            for j in at[100 * most >= self.percent * (size + sizes[at] - most)].tolist():
                if self.joined[groups[j]] == self.joined[number]:
                    continue
                shared = len(np.intersect1d(mine, shingles[begins[j]:begins[j] + sizes[j]], assume_unique=True))
                if 100 * shared >= self.percent * (size + sizes[j] - shared):
                    self.joined[self.joined == self.joined[groups[j]]] = self.joined[number]
                    yield item, names[j]


def _joining(percent: int):
    """Links between members that ask and the others of their block, by their full sets."""
    def compared(batches):
        """Rows come sorted by bucket and block, those that ask last; one block is held at a time, without them."""
        block, name = None, None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("bucket", "block", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            found = []
            for begin, end in pairwise(cuts):
                if begin == end:
                    continue
                if name != tuple(keys[begin, :2]):
                    block, name = _Block(percent), tuple(keys[begin, :2])
                rows = batch.slice(begin, end - begin)
                if not keys[begin, 2]:
                    block.add(rows)
                elif block.parts:
                    found += block.links(rows)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], _LINK.names)

    return compared


def _remaining_links(apart: DataFrame, asking: DataFrame, corpus: _Corpus, block_rows: int) -> DataFrame:
    """(a, b) for the members in the stored ``asking``: links that join their groups with all similar ones of their buckets."""
    asked = stored(apart.join(broadcast_if_small(asking), "item", "left_semi"), "asking-members")
    buckets = broadcast_if_small(stored(asked.select("bucket").distinct(), "asked-buckets"))
    met = stored(apart.join(buckets, "bucket", "left_semi"), "asked-members")
    held = (met.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("held"))
            .select("bucket", F.ceil(F.greatest(F.col("n") / block_rows, F.col("held") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    blocks = broadcast_if_small(stored(held, "blocks"))
    members = met.join(blocks, "bucket").select("bucket", F.pmod(F.xxhash64("item"), "blocks").cast("int").alias("block"), F.lit(0).alias("asks"), "item", "group")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    dealt = members.union(asked.join(blocks, "bucket").select("bucket", all_blocks, F.lit(1).alias("asks"), "item", "group"))
    full = corpus.full_sets(stored(met.select("item").distinct(), "asked-items")).join(corpus.sets.select("item", "sketch"), "item")
    return stored(dealt.join(full.select("item", "sketch", "shingles"), "item").repartition("bucket", "block")
                  .sortWithinPartitions("bucket", "block", "asks").mapInArrow(_joining(corpus.percent), _LINK).distinct(), "links")


def similar_texts(texts: DataFrame, bands: int, rows: int, percent: int = SIMILAR_PERCENT, nearest: int | None = NEAREST,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``texts`` without ``text``, with ``n_shingles`` and ``group``.

    Texts whose sets overlap by ``percent`` or more are linked; ``group`` is a
    digest shared by all texts that links connect, and null for texts without
    words, which are linked with nothing.  ``bands`` and ``rows`` decide which
    pairs are found: a pair of similarity s shares a bucket with the chance
    1 - (1 - s^rows)^bands.  All pairs of a bucket that no other links join are
    compared; with ``nearest=None`` at once, which is slower where a bucket is large.

    ``texts`` is read several times, so it must give the same rows each time.
    """
    spark = texts.sparkSession
    result = scratch_path(spark, "similar-texts")
    with temporary_tables(spark):
        carried = [c for c in texts.columns if c != "text"]
        signed = stored(texts.withColumn("signed", _signer(bands, rows)("text")).withColumn("text_key", text_key())
                        .select(*carried, "text_key", "signed.*"), "signed-texts")
        sets = stored(signed.where("n_shingles > 0").select(F.col("set_key").alias("item"), "text_key", F.col("n_shingles").alias("size"), "buckets", "sketch")
                      .dropDuplicates(["item"]), "sets")
        spread = sets.select("item", "size", F.explode("buckets").alias("bucket"))
        shared = stored(spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
        met = stored(spread.join(broadcast_if_small(shared), "bucket"), "met")
        weights = stored(met.groupBy("item").agg(F.sum("n").alias("weight")), "weights")
        members = met.drop("n", "size").join(broadcast_if_small(weights), "item")

        # Sets that meet no other are done with.
        sets = stored(sets.drop("buckets").join(broadcast_if_small(weights), "item", "left_semi"), "meeting-sets")
        corpus = _Corpus(texts, sets, percent)
        links = corpus.linked(stored(_stars(members), "edges"))
        groups = stored(connected_components(links), "groups")
        asking = sets.select("item")
        while nearest:
            near = stored(_own_centres(_apart(met, groups).drop("size"), sets, percent, nearest, block_rows).select("item", "centre"), "edges")
            # Members with fewer candidates have been compared with all of them.
            asking = stored(near.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= nearest).select("item"), "asking")
            found = corpus.linked(near)
            joined = not found.isEmpty()
            if joined:
                links = links.union(found)
                groups = stored(connected_components(links), "groups")
            if not joined or asking.isEmpty():
                break
            met = _around(met, asking)
        if not asking.isEmpty():
            links = links.union(_remaining_links(_apart(met, groups), asking, corpus, block_rows))
            groups = stored(connected_components(links), "groups")
        grouped = signed.join(broadcast_if_small(groups), F.col("set_key") == F.col("node"), "left")
        return stored(grouped.select(*carried, "n_shingles", F.coalesce("component", "set_key").alias("group")), "similar-texts", result)
