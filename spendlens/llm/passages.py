"""Passages that recur word for word, wherever they stand in their lines.

Each paragraph is cut into short pieces where the hash of two words is smaller
than those around it.  The cuts depend on nothing but the nearest words, so a
passage falls into the same pieces in every text that has it.  Pieces that occur
more than once are joined back into runs; a run ends where the number of
occurrences changes, that is where another text stops sharing it.

Paragraphs without any piece that recurs are left out from here on.  Two similar
paragraphs nearly always share one: their edges are cuts too.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import broadcast_if_small, stored
from .shingles import mixed, text_key

#: A cut is the smallest hash among this many words on either side; pieces have about twice as many words.
REACH = 3
PORTION_BYTES = 1 << 18
#: Letters of a word whose hashes are looked up; those further on are worked out.
LONG_WORD = 32
_FIELDS = ["paragraph", "paragraph_end", "place", "start", "end", "words", "digest"]
_PIECES = T.StructType([T.StructField("text_key", T.BinaryType()), *(T.StructField(f, T.LongType() if f == "digest" else T.IntegerType()) for f in _FIELDS)])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins."""
    begins = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begins[0]:begins[-1]]
    return data, begins - begins[0]


@cache
def _letter_hashes() -> np.ndarray:
    """The hash of each byte at each of the first places of a word.  A to Z count as lower case."""
    low = np.arange(256, dtype=np.uint64)
    low[65:91] += np.uint64(32)
    return mixed(low + (np.arange(LONG_WORD, dtype=np.uint64) << np.uint64(8))[:, None]).ravel()


def _words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and hash of each word, and its text and line.  A to Z count as lower case."""
    letter = (data != 32) & ((data < 9) | (data > 13))
    fresh = letter.copy()
    fresh[1:] &= ~letter[:-1]
    first = begins[:-1][begins[:-1] < len(data)]
    fresh[first] = letter[first]
    starts, used = np.flatnonzero(fresh), np.flatnonzero(letter)
    at = np.flatnonzero(fresh[used])
    lengths = np.diff(np.append(at, len(used)))
    within = np.arange(len(used)) - np.repeat(at, lengths)
    letters = _letter_hashes()[np.minimum(within, LONG_WORD - 1) * 256 + data[used]]
    if len(far := np.flatnonzero(within >= LONG_WORD)):
        low = data[used[far]].astype(np.uint64)
        low[(low >= 65) & (low <= 90)] += np.uint64(32)
        letters[far] = mixed(low + (within[far].astype(np.uint64) << np.uint64(8)))
    hashes = np.add.reduceat(letters, at) if len(at) else letters
    text = np.repeat(np.arange(len(begins) - 1), np.diff(np.searchsorted(starts, begins)))
    line_ends = np.searchsorted(starts, np.flatnonzero((data == 10) | (data == 13)))
    return starts, starts + lengths, hashes, text, np.cumsum(np.bincount(line_ends, minlength=len(starts) + 1))[:len(starts)]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before in any column, and for the first."""
    found = np.ones(len(columns[0]), bool)
    found[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return found


def _paragraphs(text: np.ndarray, line: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The paragraph of each word, and whether it has ``least_words`` words.

    A paragraph is a line of so many words, or a run of shorter lines of one text.
    """
    fresh = _changes(text, line)
    of_line = np.cumsum(fresh) - 1
    counts = np.bincount(of_line)
    long = counts >= least_words
    begins = _changes(text[fresh]) | long
    begins[1:] |= long[:-1]
    paragraph = (np.cumsum(begins) - 1)[of_line]
    return paragraph, (np.bincount(paragraph) >= least_words)[paragraph]


def _cuts(hashes: np.ndarray, paragraph: np.ndarray) -> np.ndarray:
    """The words at which pieces begin; the first word of a paragraph always does."""
    following = np.zeros_like(hashes)
    same = paragraph[1:] == paragraph[:-1]
    following[:-1][same] = hashes[1:][same]
    pairs = mixed(hashes * np.uint64(3) + following)
    lowest = np.ones(len(pairs), bool)
    for by in range(1, min(REACH, len(pairs) - 1) + 1):
        apart = paragraph[by:] != paragraph[:-by]
        lowest[by:] &= apart | (pairs[by:] < pairs[:-by])
        lowest[:-by] &= apart | (pairs[:-by] <= pairs[by:])
    # A word said over and over has no smallest hash: each is a piece.
    lowest[1:] |= ~same | (pairs[1:] == pairs[:-1])
    lowest[0] = True
    return np.flatnonzero(lowest)


def _pieces_of(texts: pa.Array, least_words: int) -> pa.ListArray:
    data, begins = _bytes(texts)
    start, end, hashes, text, line = _words(data, begins)
    if len(start):
        paragraph, enough = _paragraphs(text, line, least_words)
        start, end, hashes, text, paragraph = (c[enough] for c in (start, end, hashes, text, paragraph))
    if not len(start):
        return pa.array([[]] * len(texts), _ARROW_PIECES)
    if data.max() >= 128:
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        start, end, begins = characters[start], characters[end], characters[begins]
    start, end = start - begins[text], end - begins[text]
    cuts = _cuts(hashes, paragraph)
    last = np.append(cuts[1:], len(hashes)) - 1
    within = np.arange(len(hashes)) - np.repeat(cuts, last - cuts + 1)
    digest = np.add.reduceat(mixed(hashes + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), cuts)
    first = np.flatnonzero(_changes(paragraph[cuts]))  # the first piece of each paragraph
    sizes = np.diff(np.append(first, len(cuts)))
    columns = [np.repeat(start[cuts[first]], sizes), np.repeat(end[last[first + sizes - 1]], sizes), np.arange(len(cuts)) - np.repeat(first, sizes),
               start[cuts], end[last], last - cuts + 1]
    return pa.ListArray.from_arrays(np.searchsorted(text[cuts], np.arange(len(texts) + 1)).astype(np.int32), pa.StructArray.from_arrays(
        [*(pa.array(c.astype(np.int32)) for c in columns), pa.array(digest.view(np.int64))], fields=list(_ARROW_PIECES.value_type)))


_ARROW_PIECES = pa.list_(pa.struct([(f, pa.int64() if f == "digest" else pa.int32()) for f in _FIELDS]))


def _pieces(texts: DataFrame, least_words: int, columns: list[str], once: bool = False) -> DataFrame:
    """One row per piece of the ``texts`` (text_key, text), with some of text_key and `_FIELDS`.

    With ``once``, only the first of the copies of a text that lie close together is cut.
    Pieces are handed on portion by portion, so memory doesn't grow with a batch.
    An explode of a column of pieces would cut each text twice: once to see whether it has any.
    """
    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            if once:
                first = np.unique(batch["text_key"].dictionary_encode().indices.to_numpy(), return_index=True)[1]
                batch = batch if len(first) == batch.num_rows else batch.take(pa.array(first))
            texts = pc.fill_null(batch["text"].cast(pa.string()), "")
            begins = _bytes(texts)[1]
            bounds = sorted({0, len(texts), *np.searchsorted(begins, np.arange(PORTION_BYTES, begins[-1], PORTION_BYTES)).tolist()})
            for a, b in pairwise(bounds):
                found = _pieces_of(texts.slice(a, b - a), least_words)
                keys = batch["text_key"].slice(a, b - a).take(pc.list_parent_indices(found))
                parts = dict(zip(["text_key", *_FIELDS], [keys, *found.flatten().flatten()]))
                yield pa.RecordBatch.from_arrays([parts[c] for c in columns], columns)

    return texts.select("text_key", "text").mapInArrow(cut, T.StructType([_PIECES[c] for c in columns]))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _cut_out(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.array([[text[a:b] for text in [t.as_py()] for a, b in zip(s.as_py(), e.as_py())]
                     for t, s, e in zip(texts, starts, ends)], pa.list_(pa.string()))


def recurring_passages(docs: DataFrame, least_words: int) -> DataFrame:
    """Paragraphs of ``least_words`` or more words that share a piece with others, and the passages inside that recur word for word.

    Columns: ``doc_id``, ``start``, ``end`` (code points, end exclusive), ``text``,
    ``inside``: true for passages, and ``around``: a hash that names the paragraph.
    Up to a few words at either end of a passage may be missing from its span.
    Equal rows give equal passages; null texts have none.
    """
    texts = docs.select(text_key().alias("text_key"), "text")
    often = stored(_pieces(texts, least_words, ["digest"]).groupBy("digest").agg(F.count("*").alias("n")).where("n > 1"), "recurring-pieces")
    shared = _pieces(texts, least_words, _PIECES.names, once=True).join(broadcast_if_small(often), "digest").repartition("text_key", "paragraph")
    order = Window.partitionBy("text_key", "paragraph").orderBy("place")
    # Copies of a text have the same pieces: one of each is enough to find the runs.
    before = shared.withColumn("last_place", F.lag("place").over(order)).withColumn("last_n", F.lag("n").over(order))
    fresh = ~((F.col("last_place") == F.col("place") - 1) & (F.col("last_n") == F.col("n")))
    runs = (before.where("last_place is null or last_place < place").withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("fresh").over(order)).groupBy("text_key", "paragraph", "paragraph_end", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words")))
    passage = (F.col("words") >= least_words) & ((F.col("start") > F.col("paragraph")) | (F.col("end") < F.col("paragraph_end")))
    whole = F.struct("paragraph", F.col("paragraph").alias("start"), F.col("paragraph_end").alias("end"), F.lit(False).alias("inside"))
    inner = F.when(passage, F.struct("paragraph", "start", "end", F.lit(True).alias("inside")))
    # The places of one text: their number is bounded by its length.  Lists of numbers take a quarter of the room of structs.
    places = stored(runs.select("text_key", F.explode(F.array_compact(F.array(whole, inner))).alias("place"))
                    .groupBy("text_key").agg(F.collect_set("place").alias("places"))
                    .select("text_key", *[F.col("places")[c].alias(c) for c in ("paragraph", "start", "end", "inside")]), "places")
    found = docs.select("doc_id", "text", text_key().alias("text_key")).join(broadcast_if_small(places), "text_key")
    cut = found.select("doc_id", "text_key", F.explode(F.arrays_zip(
        "paragraph", "start", "end", "inside", _cut_out("text", "start", "end").alias("text"))).alias("p"))
    return stored(cut.select("doc_id", "p.start", "p.end", "p.text", "p.inside", F.xxhash64("text_key", "p.paragraph").alias("around")), "passages")
