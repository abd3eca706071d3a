"""Scores of documents for queries."""

from pyspark.sql import functions as F

from spendlens.operators import search
from spendlens.operators.search import keyword_scores
from spendlens.plans.text import Corpus


def test_scores_are_summed_where_a_document_lies(spark):
    post = spark.createDataFrame([(d, w, 1) for d in range(30) for w in ("common", f"word{d}")], "doc_id long, term string, tf long")
    queries = spark.createDataFrame([(1, "common", 1), (1, "word3", 1), (2, "common", 1), (2, "missing", 1)], "item_id long, term string, qtf long")
    scores = keyword_scores(post, queries)
    found = {(r.item_id, r.doc_id): r.score for r in scores.collect()}
    assert found == {(item, d): 2 if (item, d) == (1, 3) else 1 for item in (1, 2) for d in range(30)}
    # A shuffle by query and document would have a row for nearly every pair of them.
    assert "hashpartitioning(item_id" not in scores._jdf.queryExecution().executedPlan().toString()


def test_sums_are_dealt_by_the_rows_they_take(spark, monkeypatch):
    """Few bytes of postings may meet many queries, and few bytes of text may have many words."""
    monkeypatch.setattr(search, "SUMMED_PER_TASK", 100, raising=False)
    docs = spark.createDataFrame([(d, f"common word{d}") for d in range(400)], "doc_id long, text string")
    queries = spark.createDataFrame([(item, "common", 1) for item in range(5)], "item_id long, term string, qtf long")
    corpus = Corpus(docs)
    assert corpus.postings.select(F.input_file_name().alias("part")).distinct().count() == 8
    asked = search.asked_postings(corpus.postings, queries)
    assert asked.count() == 400 and asked.rdd.getNumPartitions() == 20
