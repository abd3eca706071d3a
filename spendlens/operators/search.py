"""Text retrieval as joins over a postings table.

A corpus becomes postings ``(doc_id, term, tf)`` plus document lengths; a set
of queries becomes ``(item_id, term, qtf)``.  Every scorer joins query terms
to postings on the term (an inverted-index lookup), so only documents sharing
a term with a query are touched, and sums per (item_id, doc_id).  Top-k per
query is a ``row_number`` filter, which Spark plans as a per-partition group
limit before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from ..session import bounded_side, stored

# Numbers that count extra in keyword search: more than five digits, leading 2.
LONG_NUMBER = r"^2[0-9]{5,}$"
LONG_NUMBER_BONUS = 6

# Words, or meetings of a query's term with a document, that one task sums up in memory.
SUMMED_PER_TASK = 1 << 20

BM25_K1 = 1.5
BM25_B = 0.75
IDF_EPSILON = 1e-6


def tokenized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return docs.select(F.col(id_col), word_tokens(text_col).alias("tokens"))


def postings(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, term, tf) for every distinct term of every document."""
    return (tokens.select(id_col, F.explode("tokens").alias("term"))
            .groupBy(id_col, "term").agg(F.count("*").alias("tf")))


def lengths(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    return tokens.select(id_col, F.size("tokens").alias("length"))


def document_frequency(post: DataFrame) -> DataFrame:
    return post.groupBy("term").agg(F.count("*").alias("df"))


# Decimals kept when ranking: scores equal up to summation-order noise tie.
RANK_DECIMALS = 10


def top_k(scores: DataFrame, k: int, group: str = "item_id", score: str = "score",
          tie: str = "doc_id") -> DataFrame:
    """The k best rows per group, ties to the smaller ``tie`` value, with a 1-based rank.

    Scores are compared after rounding to RANK_DECIMALS, so documents with the
    same score in exact arithmetic (copies of one text) tie and fall to the
    smaller id whatever the order of the floating-point sums.
    """
    w = Window.partitionBy(group).orderBy(F.round(F.col(score), RANK_DECIMALS).desc(), F.col(tie).asc())
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def parts_for(rows: float) -> int:
    """Parts in which so many rows are summed up without spilling, however few bytes they are shuffled as."""
    return max(1, math.ceil(rows / SUMMED_PER_TASK))


def asked_postings(doc_post: DataFrame, query_post: DataFrame) -> DataFrame:
    """The postings of terms that queries ask for, dealt by document.

    Sums per query and document then need no further shuffle, in which a common
    term would have a row for every query and document.  There are as many parts
    as those rows need, not the few that the postings themselves would fill.
    """
    spark = doc_post.sparkSession
    asking = bounded_side(query_post.groupBy("term").agg(F.count("*").alias("_asking")))
    asked = stored(doc_post.join(asking, "term"), "asked-postings")
    hits = asked.agg(F.sum("_asking")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), parts_for(hits))
    return asked.drop("_asking").repartition(parts, "doc_id")


def keyword_scores(doc_post: DataFrame, query_post: DataFrame) -> DataFrame:
    """Distinct shared words per (item_id, doc_id), long numbers counting extra."""
    hits = asked_postings(doc_post.select("doc_id", "term"), query_post).join(bounded_side(query_post.select("item_id", "term")), "term")
    points = F.when(F.col("term").rlike(LONG_NUMBER), 1 + LONG_NUMBER_BONUS).otherwise(1)
    return hits.groupBy("item_id", "doc_id").agg(F.sum(points).cast("long").alias("score"))


def _item_best(scores: DataFrame) -> DataFrame:
    """Best score per item, aggregated map-side and broadcast when measured small.

    Joining this back, instead of a window over the item, keeps a query that
    matches most of the corpus from landing in one task.
    """
    return bounded_side(scores.groupBy("item_id").agg(F.max("score").alias("_best")))


def best_only(scores: DataFrame) -> DataFrame:
    """All rows sharing the top positive score of their item."""
    positive = scores.where(F.col("score") > 0)
    return (positive.join(_item_best(positive), "item_id")
            .where(F.col("score") == F.col("_best")).drop("_best"))


def tfidf_weights(doc_post: DataFrame, doc_len: DataFrame, df: DataFrame, n_docs: int) -> DataFrame:
    """weight = tf / length * ln((N + eps) / (df + eps)) per (doc_id, term)."""
    idf = F.log((F.lit(float(n_docs)) + IDF_EPSILON) / (F.col("df") + IDF_EPSILON))
    return (doc_post.join(doc_len, "doc_id").join(df, "term")
            .select("doc_id", "term", (F.col("tf") / F.col("length") * idf).alias("weight")))


def cosine_scores(weights: DataFrame, query_post: DataFrame, df: DataFrame, n_docs: int) -> DataFrame:
    """Cosine between each query's tf-idf vector (corpus idf) and each document's."""
    idf = F.log((F.lit(float(n_docs)) + IDF_EPSILON) / (F.col("df") + IDF_EPSILON))
    q = bounded_side(query_post.join(df, "term").select("item_id", "term", (F.col("qtf") * idf).alias("qw")))
    q_norm = bounded_side(q.groupBy("item_id").agg(F.sqrt(F.sum(F.col("qw") * F.col("qw"))).alias("qn")))
    d_norm = weights.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("dn"))
    # Norms join the postings, which are far fewer than the pairs of queries and documents.
    dots = (asked_postings(weights, query_post).join(d_norm, "doc_id").join(q, "term").groupBy("item_id", "doc_id")
            .agg(F.sum(F.col("qw") * F.col("weight")).alias("dot"), F.max("dn").alias("dn")))
    scored = dots.join(q_norm, "item_id")
    score = F.try_divide(F.col("dot"), F.col("qn") * F.col("dn"))
    return scored.select("item_id", "doc_id", score.alias("score")).where(F.col("score") > 0)


def bm25_scores(doc_post: DataFrame, doc_len: DataFrame, df: DataFrame, query_post: DataFrame,
                n_docs: int, avg_len: float, k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Okapi BM25 per (item_id, doc_id); each distinct query term counts once."""
    n = F.lit(float(n_docs))
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(k1) * (1 - b + b * F.col("length") / F.lit(avg_len if avg_len > 0 else 1.0))
    term_score = idf * F.col("tf") * (k1 + 1) / (F.col("tf") + norm)
    asked = bounded_side(query_post.select("item_id", "term").join(df, "term"))
    per_term = asked_postings(doc_post, query_post).join(doc_len, "doc_id").join(asked, "term")
    return (per_term.groupBy("item_id", "doc_id").agg(F.sum(term_score).alias("score"))
            .where(F.col("score") > 0))


def corpus_stats(doc_len: DataFrame) -> tuple[int, float]:
    """Number of documents and their mean length in tokens (one aggregate job)."""
    row = doc_len.agg(F.count("*").alias("n"), F.avg("length").alias("avg")).first()
    n = int(row["n"] or 0)
    avg = float(row["avg"]) if row["avg"] is not None else 0.0
    return n, avg if not math.isnan(avg) else 0.0


def scaled_by_best(scores: DataFrame, name: str) -> DataFrame:
    """Each score divided by the best score of its item."""
    return (scores.join(_item_best(scores), "item_id")
            .select("item_id", "doc_id", (F.col("score") / F.col("_best")).alias(name)))


def blend(parts: dict[str, tuple[DataFrame, float]]) -> DataFrame:
    """Weighted sum of scaled scores per (item_id, doc_id); a missing part counts 0."""
    joined = None
    for name, (frame, _) in parts.items():
        joined = frame if joined is None else joined.join(frame, ["item_id", "doc_id"], "full")
    total: Column = sum((F.coalesce(F.col(n), F.lit(0.0)) * w for n, (_, w) in parts.items()), F.lit(0.0))
    return joined.select("item_id", "doc_id", total.alias("score"))
