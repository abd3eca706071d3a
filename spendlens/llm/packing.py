"""Packing documents into training sequences: concatenate, then cut.

The token ids of all documents, each followed by an end id, form one long
stream that is cut into windows of a fixed length, so only the last sequence is
short.  Positions in the stream come from prefix sums in two passes:

1. every task turns its documents into ids and notes where each begins within
   the task; this table is written to shared storage, so a later retry reads the
   same order;
2. the totals of the tasks are summed up to the position where each task begins.

A document that crosses window borders gives one record per window.  No token
is shuffled.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

SEQUENCE_TOKENS = 2048
END_ID = 1
#: How the vocabulary divides a text before pairs are merged.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_STREAM = T.StructType([
    T.StructField("task", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("doc_id", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])


@cache
def byte_encoder(path: str):
    """A function from text to ids, for the byte-level vocabulary file at ``path``."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    byte_of = {chr(b if b in shown else next(spare)): b for b in range(256)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_pairs", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
    plain = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # a run of white space beyond the stack of its pattern engine
            return plain.encode(text, add_special_tokens=False).ids

    return encode


def token_stream(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """(task, first, doc_id, doc_tokens, ids) of every document, written to shared storage.

    ``ids`` holds little-endian unsigned 32-bit ids; ``first`` counts the tokens
    of the same task before the document.
    """
    def encoded(batches):
        from pyspark import TaskContext

        task, first, encode = TaskContext.get().partitionId(), 0, byte_encoder(vocabulary)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                ids = [np.array([*encode(text or ""), end_id], "<u4") for text in part["text"].to_pylist()]
                sizes = [len(x) for x in ids]
                starts = [first, *accumulate(sizes, initial=first)][1:-1]
                first += sum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task] * len(ids), pa.int32()), pa.array(starts, pa.int64()), part["doc_id"].cast(pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())], _STREAM.names)

    spark = docs.sparkSession
    path = scratch_path(spark, "token-stream")
    docs.select("doc_id", "text").mapInArrow(encoded, _STREAM).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(_STREAM).parquet(path)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (binary, unsigned 32-bit little-endian), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` within the sequence.

    Null and empty texts give the end id alone.  Repeated rows and null document
    ids are packed like any other; no documents give no pieces.  Other columns
    are not carried.
    """
    stream = token_stream(docs, vocabulary, end_id)
    # One row per task that tokenised, however many documents there are.
    totals = sorted(stream.groupBy("task").agg(F.sum("doc_tokens")).collect())
    begins = list(accumulate((total for _, total in totals), initial=0))
    bases = docs.sparkSession.createDataFrame(
        [(task, begin) for (task, _), begin in zip(totals, begins)], "task int, base long")
    whole = stream.join(F.broadcast(bases), "task").withColumn("at", F.col("base") + F.col("first"))
    window = F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + doc_tokens - 1) div {length}")))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return (whole.select("*", window.alias("sequence_id"))
            .select("doc_id", (begin - F.col("at")).alias("start"), (end - begin).alias("length"),
                    F.substring("ids", ((begin - F.col("at")) * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
                    "doc_tokens", "sequence_id", (begin % length).alias("offset")))
