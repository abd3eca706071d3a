"""Token ids in plain binary files, with an index that finds each document at once.

Documents are encoded in ascending order of their ids.  A shard is a pair of
files: ``<name>.bin`` holds the ids of its documents, one after another, and
``<name>.idx`` a minimal perfect hash over the document ids, which numbers them
without gaps.  Under its number a document has a fingerprint, the place where its
ids begin and how many there are.  The fingerprint tells ids that were never
written from those that were.

``shards``, a small Parquet table, lists the shards of the attempts that
succeeded; files of a lost attempt are in no shard and do no harm.  As the ids
ascend, the table also tells in which shard to look.
"""

from __future__ import annotations

import io
import json
import re
import uuid
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END_ID = 2
#: A shard ends after so many tokens or documents.
SHARD_TOKENS, SHARD_DOCUMENTS = 64 << 20, 4 << 20
#: Bytes of ids that are read or handed on at once.
READ_BYTES = 16 << 20
#: Bytes of ids that one task reads where all documents are asked for.
TASK_BYTES = 256 << 20

_SHARDS = "task int, number int, name string, width int, documents long, tokens long, first_id long, last_id long"
_FOUND = "doc_id long, start long, n_tokens long, ids binary"

# White space, letters and numbers up to U+017F, after lower-casing, as the vocabulary's word rule sees them.
_SPACE, _LETTER, _NUMBER = r" \t-\r\x85\xa0", "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+")
#: Texts with other characters, or with what may be a special token, are left to the tokenizers library.
_UNUSUAL = re.compile(r"[^\x01-ſ–—‘’“”„…€]|<\|")
_WORD_END = "\0"
#: Words from this length on are left to the library as well: its time for them doesn't grow with the square.
_LONG_WORD = 1000


def latin_words(text: str) -> list[str] | None:
    """The words of a text as the vocabulary's rule for them has it, lower-cased; None if the text needs the library's own rule."""
    return None if _UNUSUAL.search(text) else _WORDS.findall(text.lower())


@cache
def word_encoder(path: str):
    """A function from a text to its ids, for the vocabulary of words with end marks at ``path``.

    The end mark becomes a character of its own that joins the last symbol of the
    word before all other merges, which turns the vocabulary into one of plain
    bytes.  Those are merged by a much faster library, to the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    byte_of = {chr(b if b in shown else next(spare)): b for b in range(256)}
    mark, end = model["end_of_word_suffix"], _WORD_END.encode()

    def as_bytes(token: str) -> bytes:
        body = token.removesuffix(mark)
        return bytes(byte_of[c] for c in body) + (end if body != token else b"")

    # The ids of single symbols come before those of merges, so a symbol and its mark are joined first.
    ranks = {as_bytes(token): i for token, i in model["vocab"].items()} | {end: 1 + max(model["vocab"].values())}
    fast = tiktoken.Encoding("words", pat_str=f"[^{_WORD_END}]+{_WORD_END}", mergeable_ranks=ranks, special_tokens={})
    plain = Tokenizer.from_file(path)
    plain.no_padding()
    plain.no_truncation()

    def encode(text: str) -> list[int]:
        words = latin_words(text)
        if words is not None and max(map(len, words), default=0) < _LONG_WORD:
            return fast.encode_ordinary(_WORD_END.join([*words, ""]))
        return plain.encode(text, add_special_tokens=False).ids

    return encode


def _scattered(keys: np.ndarray, turn: int) -> np.ndarray:
    """64-bit keys scattered evenly, one to one, in another way each turn."""
    x = keys + np.uint64((2 * turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers from 0 for distinct keys, without gaps, in about four bits a key.

    Each level is a row of bits, two per key that is left.  Keys that are alone on
    their bit set it; the others go on to the next level.  The number of a key is
    the count of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, left = [], [], keys.view(np.uint64)
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            bit = (_scattered(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            met = np.bincount(bit, minlength=size)
            sizes.append(size)
            levels.append(np.packbits(met == 1, bitorder="little"))
            left = left[met[bit] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.empty(0, np.uint8)]).view("<u8"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that wasn't given."""
        keys, found, begin = keys.view(np.uint64), np.full(len(keys), -1, np.int64), 0
        for turn, size in enumerate(self.sizes.tolist()):
            left = np.flatnonzero(found < 0)
            bit = begin + (_scattered(keys[left], turn) % np.uint64(size)).astype(np.int64)
            word, place = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> place & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
            found[left[hit]] = (self.before[bit >> 6] + below)[hit]
            begin += size
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_scattered(keys.view(np.uint64), 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _file_system(uri: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


class _Shard:
    """A shard being written."""

    def __init__(self, path: str, task: int, number: int, width: int):
        self.place = (task, number, f"{task:06d}-{number:04d}-{uuid.uuid4().hex[:12]}")
        self.system, folder = _file_system(path)
        self.base, self.type = f"{folder}/{self.place[2]}", np.dtype(f"<u{width}")
        self.out = self.system.open_output_stream(f"{self.base}.bin")
        self.keys: list[int | None] = []
        self.sizes: list[int] = []
        self.tokens = 0

    def add(self, key: int | None, ids: list[int]) -> None:
        self.out.write(np.array(ids, self.type).tobytes())
        self.keys.append(key)
        self.sizes.append(len(ids))
        self.tokens += len(ids)

    @property
    def full(self) -> bool:
        return self.tokens >= SHARD_TOKENS or len(self.keys) >= SHARD_DOCUMENTS

    def close(self) -> pa.RecordBatch:
        self.out.close()
        known = np.array([i for i, key in enumerate(self.keys) if key is not None], np.int64)
        keys, first = np.unique(np.array([self.keys[i] for i in known], np.int64), return_index=True)
        sizes = np.array(self.sizes, np.int64)
        begins, at = np.cumsum(sizes) - sizes, known[first]
        index = PerfectHash.over(keys)
        order = np.argsort(index.numbers(keys))
        held = io.BytesIO()
        np.savez(held, levels=index.sizes, words=index.words, fingerprints=fingerprints(keys)[order], begins=begins[at][order], sizes=sizes[at][order])
        with self.system.open_output_stream(f"{self.base}.idx") as out:
            out.write(held.getvalue())
        ends = [int(keys[0]), int(keys[-1])] if len(keys) else [None, None]
        row = [*self.place, self.type.itemsize, len(self.keys), self.tokens, *ends]
        return pa.RecordBatch.from_pylist([dict(zip([c.split()[0] for c in _SHARDS.split(", ")], row))], _arrow(_SHARDS))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def _in_order(rows: DataFrame, *partitions: int) -> DataFrame:
    """Rows in ascending order of ``doc_id`` over all partitions; an id with very many rows is spread over several."""
    spread = rows.withColumn("_row", F.monotonically_increasing_id())
    return spread.repartitionByRange(*partitions, "doc_id", "_row").sortWithinPartitions("doc_id", "_row").drop("_row")


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of all ``docs`` (doc_id, text), each followed by ``end_id``, to the new folder ``path``.

    Every machine must be able to write there and to read the vocabulary file.
    Null and empty texts have the end id alone.  Rows that share an id are all
    written, and the index leads to the first; rows with a null id come first of
    all and can't be looked up.  Other columns are not read.
    """
    with open(vocabulary, encoding="utf-8") as f:
        stored = json.load(f)
    largest = max(end_id, *stored["model"]["vocab"].values(), *(t["id"] for t in stored["added_tokens"]))
    width = 2 if largest < 1 << 16 else 4

    def written(batches):
        from pyspark import TaskContext

        task, number, shard, encode = TaskContext.get().partitionId(), 0, None, word_encoder(vocabulary)
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shard = shard or _Shard(path, task, number, width)
                shard.add(key, [*encode(text.as_py() or ""), end_id])
                if shard.full:
                    yield shard.close()
                    shard, number = None, number + 1
        if shard:
            yield shard.close()

    system, folder = _file_system(path)
    system.create_dir(folder, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    _in_order(rows).mapInArrow(written, _SHARDS).write.parquet(f"{path}/shards")


class TokenFiles:
    """Reads documents from the files under ``path``; ``shards`` are the rows of its table."""

    def __init__(self, path: str, shards: list):
        self.path, self.shards, base = path, [], 0
        self.bytes = sum(s.tokens * s.width for s in shards)
        for shard in sorted(shards, key=lambda s: (s.task, s.number)):
            if shard.first_id is not None:
                self.shards.append((shard.name, shard.width, base))
            base += shard.tokens
        self.last = np.array([s.last_id for s in sorted(shards, key=lambda s: (s.task, s.number)) if s.first_id is not None], np.int64)
        self.opened = None

    def _open(self, place: int):
        if self.opened is None or self.opened[0] != place:
            name, width, base = self.shards[place]
            system, folder = _file_system(self.path)
            with system.open_input_file(f"{folder}/{name}.idx") as f:
                index = dict(np.load(io.BytesIO(f.read())))
            self.opened = (place, index, PerfectHash(index["levels"], index["words"]), system.open_input_file(f"{folder}/{name}.bin"))
        return self.opened[1:]

    def read(self, keys: np.ndarray):
        """(key, start, ids) of the given keys that were written, shard by shard.

        ``start`` counts the ids of all documents before it.  Neighbouring documents are read together.
        """
        places = np.searchsorted(self.last, keys)
        for place in np.unique(places[places < len(self.last)]).tolist():
            index, numbers, file = self._open(place)
            name, width, base = self.shards[place]
            asked = keys[places == place]
            number = numbers.numbers(asked)
            there = (number >= 0) & (index["fingerprints"][number] == fingerprints(asked))
            asked, number = asked[there], number[there]
            begins, sizes = index["begins"][number], index["sizes"][number]
            order = np.argsort(begins, kind="stable")
            at = 0
            while at < len(order):
                first = begins[order[at]]
                reach = np.searchsorted(begins[order], first + READ_BYTES // width)
                part = order[at:max(reach, at + 1)]
                last = begins[part[-1]] + sizes[part[-1]]
                ids = np.frombuffer(file.read_at(int(last - first) * width, int(first) * width), f"<u{width}")
                for i in part.tolist():
                    yield int(asked[i]), int(base + begins[i]), ids[begins[i] - first:begins[i] - first + sizes[i]]
                at += len(part)


def token_files(spark: SparkSession, path: str) -> TokenFiles:
    """A reader for single documents: ``token_files(spark, path).read(np.array([7]))``."""
    return TokenFiles(path, spark.read.parquet(f"{path}/shards").collect())


def read_token_files(keys: DataFrame, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each row of ``keys`` (doc_id) that was written to ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    little-endian 32-bit numbers.  Ids that are null or were never written give no
    row; repeated ones give one each time.
    """
    context, files = keys.sparkSession.sparkContext, token_files(keys.sparkSession, path)
    shards = context.broadcast(files)
    # Keys are small, but a task reads the ids behind them: the files' size decides how many tasks there are.
    tasks = max(context.defaultParallelism, files.bytes // TASK_BYTES)
    schema = _arrow(_FOUND)

    def found(batches):
        files = shards.value
        for batch in batches:
            asked = batch["doc_id"].drop_null().to_numpy(zero_copy_only=False)
            rows, held = [], 0
            for key, start, ids in files.read(asked):
                rows.append((key, start, len(ids), ids.astype("<u4").tobytes()))
                held += len(rows[-1][3])
                if held >= READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return _in_order(keys.select(F.col("doc_id").cast("long").alias("doc_id")), tasks).mapInArrow(found, _FOUND)
