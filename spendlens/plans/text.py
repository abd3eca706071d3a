"""Text jobs: corpus tokens, the inverted index, search over the benchmark
queries (keyword, TF-IDF cosine, BM25 and their blend) and chat-message
labelling.

Search jobs build the postings of the corpus once, store them, and score every query against every document that shares
a term with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import asks_for_usage, asks_for_writing, intent_label, leading_command, reports_or_wishes
from ..operators import search as s
from ..session import bounded_side, broadcast_if_small, stored
from ..tables import Tables

TOP_K = 5
BLEND_CANDIDATES = 10
# Weights of the keyword, BM25 and cosine parts of the blended score.
BLEND_WEIGHTS = {"keyword": 1.0, "bm25": 0.6, "cosine": 0.4}


class Corpus:
    """Postings, lengths and document frequencies of the documents table, built once."""

    def __init__(self, documents: DataFrame):
        tokens = s.tokenized(documents)
        lengths = stored(s.lengths(tokens), "lengths")
        self.lengths = broadcast_if_small(lengths)
        self.n_docs, self.avg_len = s.corpus_stats(lengths)
        # Dealt by document, so that sums over its terms are nearly done before they are shuffled.
        self.postings = stored(s.postings(tokens.repartition(s.parts_for(self.n_docs * self.avg_len), "doc_id")), "postings")
        self.df = broadcast_if_small(stored(s.document_frequency(self.postings), "document-frequency"))


def _queries(benchmark: DataFrame) -> DataFrame:
    q = s.tokenized(benchmark, id_col="item_id")
    return bounded_side(q.select("item_id", F.explode("tokens").alias("term"))
                        .groupBy("item_id", "term").agg(F.count("*").alias("qtf")))


def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in order, repeats kept."""
    return s.tokenized(Tables(spark, base_dir).documents)


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each term with the sorted ids of the documents holding it and their count."""
    post = s.postings(s.tokenized(Tables(spark, base_dir).documents))
    return (post.groupBy("term")
            .agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"), F.count("*").alias("df")))


def keyword_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per benchmark query, all documents with the most distinct shared words."""
    t = Tables(spark, base_dir)
    post = s.postings(s.tokenized(t.documents))
    return s.best_only(s.keyword_scores(post, _queries(t.benchmark)))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of each term in each document."""
    c = Corpus(Tables(spark, base_dir).documents)
    return s.tfidf_weights(c.postings, c.lengths, c.df, c.n_docs)


def _cosine(c: Corpus, queries: DataFrame) -> DataFrame:
    return s.cosine_scores(s.tfidf_weights(c.postings, c.lengths, c.df, c.n_docs), queries, c.df, c.n_docs)


def _bm25(c: Corpus, queries: DataFrame) -> DataFrame:
    return s.bm25_scores(c.postings, c.lengths, c.df, queries, c.n_docs, c.avg_len)


def cosine_search(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The k best documents per query by cosine of TF-IDF vectors."""
    t = Tables(spark, base_dir)
    ranked = s.top_k(_cosine(Corpus(t.documents), _queries(t.benchmark)), k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def bm25_search(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The k best documents per query by BM25."""
    t = Tables(spark, base_dir)
    ranked = s.top_k(_bm25(Corpus(t.documents), _queries(t.benchmark)), k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def hybrid_search(spark: SparkSession, base_dir: str, k: int = TOP_K,
                  candidates: int = BLEND_CANDIDATES) -> DataFrame:
    """Keyword, BM25 and cosine scores, each scaled by its best, blended; the k best."""
    t = Tables(spark, base_dir)
    c = Corpus(t.documents)
    queries = _queries(t.benchmark)
    bm25 = stored(s.top_k(_bm25(c, queries), candidates).drop("rank"), "bm25-best")
    cosine = stored(s.top_k(_cosine(c, queries), candidates).drop("rank"), "cosine-best")
    # All other documents have only a keyword score, so no more than k of them can be among the k best.
    words = s.keyword_scores(c.postings, queries).where(F.col("score") > 0)
    met = stored(bm25.select("item_id", "doc_id").union(cosine.select("item_id", "doc_id")).distinct(), "candidates")
    keyword = stored(s.top_k(words, k + 2 * candidates).drop("rank")
                     .unionByName(words.join(broadcast_if_small(met), ["item_id", "doc_id"], "left_semi")).distinct(), "keyword-best")
    blended = s.blend({name: (s.scaled_by_best(scores, name), BLEND_WEIGHTS[name])
                       for name, scores in {"keyword": keyword, "bm25": bm25, "cosine": cosine}.items()})
    return s.top_k(blended, k).select("item_id", "rank", "doc_id", "score")


def classify_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user message labelled ask, create, edit, run, search or other, with a confidence."""
    conv = Tables(spark, base_dir).conversations
    return (conv.where(F.col("role") == "user")
            .select("conv_id", "turn", intent_label("text").alias("l"))
            .select("conv_id", F.col("turn").cast("long").alias("turn"), "l.intent", "l.confidence"))


def tag_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """User messages flagged as requests or bug reports, writing tasks or documentation
    questions, with their leading command clause."""
    conv = Tables(spark, base_dir).conversations
    return conv.where(F.col("role") == "user").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        reports_or_wishes("text").alias("is_request"),
        asks_for_writing("text").alias("is_writing_task"),
        asks_for_usage("text").alias("is_doc_question"),
        leading_command("text").alias("command"))


# One or more blank lines end a section.
SECTION_BREAK = r"\n[ \t]*\n(?:[ \t]*\n)*"


def sections_of(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per non-empty section of each document: its number, header line and content.

    A section's first line is its header and the lines after it its content.
    The split runs inside each row, so no document is gathered or regrouped.
    """
    parts = F.filter(F.split(F.col(text_col), SECTION_BREAK, -1), lambda s: F.trim(s) != "")
    exploded = documents.select(id_col, F.posexplode(parts).alias("section_no", "_section"))
    lines = F.split(F.col("_section"), "\n", -1)
    return exploded.select(
        id_col, "section_no", F.get(lines, 0).alias("header"),
        F.array_join(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), "\n").alias("content"))


def sectionize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document split into sections at blank lines, each with its header and content."""
    return sections_of(Tables(spark, base_dir).documents.select("doc_id", "text"))
