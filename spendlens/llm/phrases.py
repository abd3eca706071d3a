"""Phrases of two to four words that belong together, the best of each language.

A phrase scores by how often it occurs against its parts: cut in two, it gets
``2000000 * times / (times of the first part + times of the rest)``, and its
lowest-scoring cut counts.  A longer phrase can't occur more often than a pair
that it begins or ends with, so the counts of that pair and of the outer word
bound the score of everything that can grow from the pair.

That bound decides what is counted at all.  After words and pairs, only the
pairs with the best bounds are grown to three and four words, a language at a
time ever further down, until its best phrases are settled: until enough phrases
survive at or above the bound that was reached.  All phrases that score as much
have then been counted, ties included.

Counting runs in the tasks over whole texts.  Which pairs to grow is told to them
in bitmaps of a fixed size; a false hit in one costs time, but changes no count.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, stored

TOP = 2000
LEAST_TIMES = 30
#: A phrase is dropped if a longer one around it occurs this share of its times, in percent.
ABSORBED_PERCENT = 80
NO_LANGUAGE = "und"
#: Characters of text that a task counts at once.
PORTION = 16 << 20
#: Bits of a bitmap of words or pairs: 16 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 27
#: Pairs per wanted phrase that are grown first, and how many times more in each further turn.
OPENING, WIDER = 8, 8

_COUNTS = "lang string, phrase string, times long"
_BREAK = b"\xff"  # never part of UTF-8
_PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)
_SEED = 42


def _emit(lang: str, phrases: list[bytes | None], times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())],
        ["lang", "phrase", "times"])


class _Stream:
    """The words of many texts in a row, numbered; 0 stands between two pieces."""

    def __init__(self, lang: str, texts: list[str]):
        joined = _BREAK.join(text.encode() for text in texts).lower().translate(_PIECE_ENDS)
        self.lang, self.words = lang, joined.replace(_BREAK, b" " + _BREAK + b" ").split()
        number = defaultdict(count().__next__)
        number[_BREAK]
        self.ids = np.fromiter(map(number.__getitem__, self.words), np.int64, len(self.words))
        self.names = list(number)

    def hashes(self) -> np.ndarray:
        """For each position, the hash of its word in its language."""
        start = self.lang.encode() + b" "
        return np.fromiter((xxhash.xxh64_intdigest(start + name, _SEED) for name in self.names), np.uint64, len(self.names))[self.ids]

    def distinct(self, keys: np.ndarray, at: np.ndarray, size: int) -> pa.RecordBatch:
        """The phrases of ``size`` words that begin at ``at``; equal ``keys`` are the same phrase."""
        _, first, times = np.unique(keys, return_index=True, return_counts=True)
        return _emit(self.lang, [b" ".join(self.words[i:i + size]) for i in at[first].tolist()], times)


def _inside(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] ^ (hashes[1:] << np.uint64(1))


def _count_words(stream: _Stream):
    times = np.bincount(stream.ids, minlength=1)
    yield _emit(stream.lang, [*stream.names[1:], None], np.append(times[1:], times[1:].sum()))


def _count_pairs(words: Broadcast):
    def counted(stream: _Stream):
        usable = (stream.ids > 0) & _inside(words.value, stream.hashes())
        at = np.flatnonzero(usable[:-1] & usable[1:])
        yield stream.distinct(stream.ids[at] * len(stream.names) + stream.ids[at + 1], at, 2)

    return counted


def _count_longer(pairs: Broadcast, growing: Broadcast):
    """Phrases of three words with a growing pair, and of four with two; all their pairs are frequent."""
    def counted(stream: _Stream):
        ids, hashed = stream.ids, _pair_hashes(stream.hashes())
        if len(ids) < 3:
            return
        frequent = (ids[:-1] > 0) & (ids[1:] > 0) & _inside(pairs.value, hashed)
        grows = frequent & _inside(growing.value, hashed)
        at = np.flatnonzero(frequent)
        names, numbered = np.unique(ids[at] * len(stream.names) + ids[at + 1], return_inverse=True)
        pair = np.zeros(len(frequent), np.int64)
        pair[at] = numbered
        three = np.flatnonzero(frequent[:-1] & frequent[1:] & (grows[:-1] | grows[1:]))
        yield stream.distinct(pair[three] * len(stream.names) + ids[three + 2], three, 3)
        if len(ids) > 3:
            growing_pairs = grows[:-2].astype(np.int8) + grows[1:-1] + grows[2:]
            four = np.flatnonzero(frequent[:-2] & frequent[1:-1] & frequent[2:] & (growing_pairs >= 2))
            yield stream.distinct(pair[four] * len(names) + pair[four + 2], four, 4)

    return counted


def _frequent(texts: DataFrame, counted, least: int, name: str) -> DataFrame:
    """(lang, phrase, times) of what ``counted`` finds at least ``least`` times, and the row without a phrase."""
    def run(batches):
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held[lang.as_py()].append(text.as_py())
                size += len(held[lang.as_py()][-1])
                if size >= PORTION:
                    for one, found in held.items():
                        yield from counted(_Stream(one, found))
                    held, size = defaultdict(list), 0
        for one, found in held.items():
            yield from counted(_Stream(one, found))

    return stored(texts.mapInArrow(run, _COUNTS).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
                  .where((F.col("times") >= least) | F.col("phrase").isNull()), name)


def _word_hash(word: Column) -> Column:
    return F.xxhash64(F.concat("lang", F.lit(" "), word))


def _bitmap(rows: DataFrame, hashed: Column) -> Broadcast:
    """The hashes of ``rows`` as bits of one array of fixed size."""
    spark = rows.sparkSession
    placed = rows.select((hashed.bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("bit"))  # Spark numbers bits from 1
    parts = (placed.groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in parts:
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return spark.sparkContext.broadcast(bitmap)


def _score(times: str, parts: Column) -> Column:
    """Exact also where the product exceeds 64 bits."""
    scaled = F.col(times).cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    return F.call_function("div", scaled, parts.cast("decimal(20,0)"))


def _joined(words: Column, begin: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def _bounded_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with ``hashed`` and with ``bound``, the most that a phrase beginning or ending with the pair can score."""
    split = pairs.withColumn("first", F.split("phrase", " ")[0]).withColumn("last", F.split("phrase", " ")[1])
    of = lambda end: words.select("lang", F.col("phrase").alias(end), F.col("times").alias(f"{end}_times"))
    return stored(split.join(of("first"), ["lang", "first"]).join(of("last"), ["lang", "last"]).select(
        "lang", "phrase", "times", _word_hash(F.col("first")).bitwiseXOR(F.shiftleft(_word_hash(F.col("last")), 1)).alias("hashed"),
        _score("times", F.least("first_times", "last_times") + F.col("times")).alias("bound")), "bounded-pairs")


def _scored(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """``candidates`` with l, r and score of their lowest-scoring cut."""
    words = F.split("phrase", " ")
    cuts = (candidates.select("lang", "phrase", "times", words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .select("lang", "phrase", "times", "k", _joined(F.col("w"), 1, F.col("k")).alias("left"),
                    _joined(F.col("w"), F.col("k") + 1, F.size("w") - F.col("k")).alias("right")))
    of = lambda part, name: known.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
    cut = F.struct(_score("times", F.col("l") + F.col("r")).alias("score"), "k", "l", "r")
    return (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
            .groupBy("lang", "phrase").agg(F.first("times").alias("a"), F.min(cut).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _surviving(scored: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one longer by a word.

    That covers phrases longer by two words as well: the one between occurs no
    less often.
    """
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    parts = F.explode(F.array(_joined(words, 1, size - 1), _joined(words, F.lit(2), size - 1)))
    around = longer.select("lang", parts.alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("around"))
    return (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * percent)).drop("around"))


def characteristic_phrases(docs: DataFrame, top: int = TOP, least_times: int = LEAST_TIMES, absorbed_percent: int = ABSORBED_PERCENT,
                           opening: int = OPENING) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its lowest-scoring
    cut, ``n`` all words of the language.  A to Z count as lower case; phrases
    don't reach across punctuation or line ends.  Equal scores are ordered by
    ``a``, then by the phrase.

    Documents without a language form one of their own, ``und``.  Null texts
    count as empty, repeated rows as often as they are there.  Only ``lang`` and
    ``text`` are read; no documents give no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = _frequent(texts, _count_words, least_times, "words")
    words = counted.where(F.col("phrase").isNotNull())
    pairs = _bounded_pairs(_frequent(texts, _count_pairs(_bitmap(words, _word_hash(F.col("phrase")))), least_times, "pairs"), words)
    frequent = _bitmap(pairs, F.col("hashed"))

    best_first = Window.partitionBy("lang").orderBy(F.desc("bound"))
    waiting, width, settled = pairs, opening * top, None
    while not waiting.isEmpty():
        reached = stored(waiting.select("lang", "bound", F.row_number().over(best_first).alias("place")).where(F.col("place") <= width)
                         .groupBy("lang").agg(F.when(F.count("*") == width, F.min("bound")).otherwise(0).alias("reached")), "reached")
        growing = waiting.join(F.broadcast(reached), "lang").where("bound >= reached")
        longer = _frequent(texts, _count_longer(frequent, _bitmap(growing, F.col("hashed"))), least_times, "longer")
        plain = waiting.select("lang", "phrase", "times").union(longer)
        scored = _scored(plain, broadcast_if_small(stored(plain.union(words), "known")))
        found = stored(_surviving(scored.join(F.broadcast(reached), "lang").where("score >= reached"), longer, absorbed_percent), "surviving")
        done = stored(reached.join(found.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
                      .where(F.col("reached").eqNullSafe(0) | (F.col("found") >= top)).select("lang"), "settled-languages")
        final = found.join(F.broadcast(done), "lang", "left_semi").drop("reached")
        settled = settled.union(final) if settled else final
        waiting, width = stored(waiting.join(F.broadcast(done), "lang", "left_anti"), "waiting"), width * WIDER
    if settled is None:
        settled = pairs.select("lang", "phrase", F.col("times").alias("a"), F.col("times").alias("l"), F.col("times").alias("r"),
                               F.col("bound").alias("score"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    totals = counted.where(F.col("phrase").isNull()).select("lang", F.col("times").alias("n"))
    return (settled.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
