"""Exact duplicates through an extendible-hash index on shared files.

Texts are compared without white space.  Rows of equal texts are first combined
where they are read, by their bytes, so a text with millions of copies crosses
the network once per task.  What remains is indexed: the top bits of a hash
name a bucket, the directory doubles while any bucket holds more than its
capacity, and only overfull buckets are split.  One owner task works through
each bucket and appends it to the index.

A document finds its entry through the directory: its hash names a slot, the
slot names the bucket.  Different texts with one hash are chained: their bytes
are kept beside the index, and documents with such a hash are told apart by them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, scratch_path, stored
from .columns import new_name

BUCKET_ENTRIES = 50_000
#: How often an overfull bucket is split at most.
SPLITS = 8


def squeezed(text: Column | str = "text") -> Column:
    """The text without white space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _key(body: Column | str, bits: int) -> Column:
    """The first ``bits`` bits of the hash of a text, as the top bits of a long."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(body), 64 - bits), 64 - bits) if bits < 64 else F.xxhash64(body)


def _bucket(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


@dataclass(frozen=True)
class CopyIndex:
    """Tables of the index.

    ``entries``: one row per distinct text (depth, bucket, key, text_sha256,
    keep_id, group_size); ``directory``: the bucket of each slot (slot, depth,
    bucket), a slot being the first ``depth`` bits of a key; ``chains``: the
    texts whose key another text has too (key, body, text_sha256).
    """

    entries: DataFrame
    directory: DataFrame
    chains: DataFrame
    depth: int
    key_bits: int


def copy_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES, key_bits: int = 64) -> CopyIndex:
    """The index of the distinct texts of ``docs``.

    ``keep_id`` is the document with the most characters, then the smallest id.
    ``capacity`` bounds the entries of a bucket, not those of the index; a bucket
    that ``SPLITS`` splits don't bring under it stays as it is.
    """
    spark = docs.sparkSession
    body = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), squeezed().alias("body"))
    combined = stored(
        body.groupBy("body", "chars").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .select(_key("body", key_bits).alias("key"), F.sha2("body", 256).alias("text_sha256"), "chars", "first_id", "copies"), "texts")
    path = scratch_path(spark, "copy-index")
    waiting, depth = combined, min(key_bits, max(0, math.ceil(math.log2(max(1, combined.count()) / capacity))))
    deepest = min(key_bits, depth + SPLITS)
    while True:
        placed = waiting.withColumn("bucket", _bucket(depth))
        overfull = stored(placed.groupBy("bucket").count().where((F.col("count") > capacity) & F.lit(depth < deepest))
                          .select("bucket"), "overfull")
        (placed.join(overfull, "bucket", "left_anti").repartition("bucket").groupBy("bucket", "key", "text_sha256")
         .agg(F.max(F.struct("chars", (-F.col("first_id")).alias("minus_id"))).alias("best"), F.sum("copies").alias("group_size"))
         .select("bucket", "key", "text_sha256", (-F.col("best.minus_id")).alias("keep_id"), "group_size")
         .write.parquet(f"{path}/depth={depth}"))
        if overfull.isEmpty():
            break
        waiting, depth = placed.join(overfull, "bucket", "left_semi").drop("bucket"), depth + 1

    entries = spark.read.parquet(path)
    # A bucket that was split less often than others has several slots.
    slots = F.expr(f"explode(sequence(shiftleft(bucket, {depth} - depth), shiftleft(bucket + 1, {depth} - depth) - 1))")
    directory = stored(entries.select("depth", "bucket").distinct().select(slots.alias("slot"), "depth", "bucket"), "copy-directory")
    several = stored(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-keys")
    chains = docs.select(squeezed().alias("body")).withColumn("key", _key("body", key_bits)).join(broadcast_if_small(several), "key")
    chains = several.select("key", F.lit("").alias("body"), F.lit("").alias("text_sha256")) if several.isEmpty() else \
        stored(chains.distinct().select("key", "body", F.sha2("body", 256).alias("text_sha256")), "chains")
    return CopyIndex(entries, directory, chains, depth, key_bits)


def exact_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES, key_bits: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Null and empty texts are equal to each other.  Repeated rows count as copies
    and share their decision.  Of equally long texts, one with an id stays rather
    than one without; the longest stays with or without an id.  Other columns are
    not carried.
    """
    index = copy_index(docs, capacity, key_bits)
    rows = docs.select("doc_id", squeezed().alias("body")).withColumn("key", _key("body", key_bits))
    if index.chains.isEmpty():
        rows = rows.select("doc_id", "key")
        chained = F.lit(True)
    else:
        rows = rows.join(broadcast_if_small(index.chains.withColumnRenamed("text_sha256", "chained")), ["key", "body"], "left").drop("body")
        chained = F.col("chained").isNull() | (F.col("chained") == F.col("text_sha256"))
    placed = rows.withColumn("slot", _bucket(index.depth)).join(broadcast_if_small(index.directory), "slot")
    return placed.join(index.entries, ["depth", "bucket", "key"]).where(chained).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    name = new_name(docs, "text_sha256")
    decided = stored(exact_copies(docs).select("doc_id", F.col("text_sha256").alias(name), "kept"), "decisions")
    same = lambda other: docs_keyed["doc_id"].eqNullSafe(other["doc_id"]) & (docs_keyed[name] == other[name])
    docs_keyed = docs.withColumn(name, F.sha2(squeezed(), 256))
    repeated = stored(decided.where("kept").groupBy("doc_id", name).count().where("count > 1").drop("count"), "repeated")
    dropped = decided.where("not kept").select("doc_id", name).distinct()
    if repeated.isEmpty():
        return docs_keyed.join(dropped, same(dropped), "left_anti").drop(name)
    aside = dropped.union(repeated)
    single = docs_keyed.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", name])
    return docs_keyed.join(aside, same(aside), "left_anti").union(single).drop(name)
