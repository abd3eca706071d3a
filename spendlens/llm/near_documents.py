"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, stored, temporary_tables
from .columns import new_name
from .shingles import SIMILAR_PERCENT, similar_texts

#: A pair of similarity 0.75 shares one of 40 buckets of 5 bins with a chance of 0.99998.
BANDS, ROWS = 40, 5


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked whose sets of five-word shingles overlap by ``percent``
    or more; ``component_id`` is the smallest id that links reach.  Null, empty
    and blank texts are linked with nothing.  Repeated rows come back as often as
    they are there, with one decision.  A row with a null id is kept only if no
    row with an id is linked to it.  Other columns are not carried.
    """
    found = similar_texts(docs.select("doc_id", "text"), BANDS, ROWS, percent)
    smallest = stored(found.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("smallest")), "smallest")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (found.join(smallest, "group", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one text of each group of near copies; all columns unchanged.

    The text of the smallest id stays, a null id coming last.  Rows are dropped by
    id and text, so other texts with the same id, or also without one, stay.
    """
    spark, name = docs.sparkSession, new_name(docs, "text_sha256")
    keyed = docs.withColumn(name, F.sha2(F.coalesce("text", F.lit("")), 256))
    kept = scratch_path(spark, "dropped")
    with temporary_tables(spark):
        found = similar_texts(keyed.select("doc_id", name, "text"), BANDS, ROWS, percent).where("group is not null")
        place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", name)
        first = stored(found.groupBy("group").agg(F.min(place).alias("first")), "first")
        dropped = stored(found.join(first, "group").where(~place.eqNullSafe(F.col("first"))).select("doc_id", name).distinct(), "dropped", kept)
    same = keyed["doc_id"].eqNullSafe(dropped["doc_id"]) & (keyed[name] == dropped[name])
    return keyed.join(dropped, same, "left_anti").drop(name)
