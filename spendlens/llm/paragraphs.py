"""Paragraphs and passages that recur across and within documents, word for word or nearly.

Documents are cut at line ends, with neighbouring short lines taken together.
Passages that recur inside otherwise different paragraphs are cut out as
paragraphs of their own.  All are compared by MinHash banding with bands tuned
for recall, colliding ones are confirmed by the exact overlap of their five-word
shingles, and of each group that links connect the first paragraph stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, scratch_path, stored, temporary_tables
from .passages import recurring_passages
from .shingles import SIMILAR_PERCENT, similar_texts

#: A pair of similarity 0.75 shares one of 16 buckets of 3 bins with a chance of 0.9998.
BANDS, ROWS = 16, 3
LEAST_WORDS = 20


def repeated_paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per paragraph, or passage inside one, that has an equal or similar one elsewhere.

    Columns: ``doc_id``, ``start`` and ``end`` (code points, end exclusive),
    ``n_shingles``, ``group_id`` (the smallest document id of the group),
    ``group_size`` and ``removed``: false for the first of a group, by document
    id, then position, true for the others.  A passage is left out where the
    paragraph around it belongs to the same group; if that recurs in another
    group, both are listed, so spans may overlap.  Rows with a null id
    come last.  Of repeated rows with the same id, all first paragraphs stay.
    Null texts and texts of fewer than ``least_words`` words have no paragraphs;
    other columns are not carried.
    """
    spark = docs.sparkSession
    result = scratch_path(spark, "repeated-paragraphs")
    with temporary_tables(spark):
        found = similar_texts(recurring_passages(docs, least_words), BANDS, ROWS, percent)
        several = stored(found.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group"), "paragraph-groups")
        found = stored(found.join(broadcast_if_small(several), "group"), "similar-paragraphs")
        covered = found.where("not inside").select("group", "around")
        found = found.where("not inside").unionByName(found.where("inside").join(covered, ["group", "around"], "left_anti"))
        place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "start")
        groups = stored(found.groupBy("group").agg(F.count("*").alias("group_size"), F.min(place).alias("first"))
                        .where("group_size > 1"), "group-firsts")
        return stored(found.join(groups, "group").select(
            "doc_id", "start", "end", "n_shingles", F.col("first.doc_id").alias("group_id"), "group_size",
            (~place.eqNullSafe(F.col("first"))).alias("removed")), "repeated-paragraphs", result)
