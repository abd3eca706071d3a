"""Subword encoding and decoding with a byte-pair vocabulary.

The vocabulary is one of lower-cased words that end with a mark.  Two
neighbouring bytes that occur inside no vocabulary entry can never be merged
across, so they mark a certain cut: texts are cut at all such pairs, the
fragments are merged independently, and their ids are concatenated.  The cuts of
a whole text come from one look-up of its byte pairs in a table.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from .token_files import latin_words

#: Characters that stand for the end of a word and for a cut within one.
END, CUT = "\0", "\1"
#: Fragments from this length on are merged by the tokenizers library, whose time for them doesn't grow with the square.
LONG_FRAGMENT = 1000


class SubwordCoder:
    """Encodes and decodes single texts with the vocabulary file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        model = stored["model"]
        vocabulary, mark = model["vocab"], model["end_of_word_suffix"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spare = iter(range(256, 512))
        self.byte_of = {chr(b if b in shown else next(spare)): b for b in range(256)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()

        ranks, self.joined = {}, np.zeros((256, 256), bool)
        for token, i in vocabulary.items():
            body = token.removesuffix(mark)
            entry = bytes(map(self.byte_of.__getitem__, body)) + (END.encode() if body != token else b"")
            ranks[entry] = i
            self.joined[list(entry[:-1]), list(entry[1:])] = True
        # A word's last symbol takes the mark before anything else: the ids of single symbols are the lowest.
        ranks[END.encode()] = 1 + max(vocabulary.values())
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{END}{CUT}]+{END}?", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _words(self, text: str) -> list[str]:
        if (words := latin_words(text)) is not None:
            return words
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in split]

    def _encode_part(self, text: str) -> list[int]:
        """Ids of a text without special tokens."""
        if END not in text and CUT not in text:
            data = np.frombuffer(END.join([*self._words(text), ""]).encode(), np.uint8)
            if not len(data):
                return []
            within = (data[:-1] != ord(END)) & (data[1:] & 0xC0 != 0x80)  # not between words, nor inside a character
            cuts = np.flatnonzero(within & ~self.joined[data[:-1], data[1:]]) + 1
            ends = np.sort(np.concatenate([[0], cuts, np.flatnonzero(data == ord(END)) + 1]))
            if np.diff(ends).max() < LONG_FRAGMENT:
                return self.merge(np.insert(data, cuts, ord(CUT)).tobytes().decode())
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        ids: list[int] = []
        for part in self.split_special.split(text or "") if self.split_special else [text or ""]:
            ids += [self.special[part]] if part in self.special else self._encode_part(part)
        return np.array(ids, np.int32)

    def decode(self, ids) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def coder(path: str) -> SubwordCoder:
    return SubwordCoder(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with ``output``: the ids of the whole text as ``array<int>``.

    ``vocabulary`` is the path of the vocabulary file, present on every machine.
    Null texts count as empty and have an empty list.  Repeated rows stay; a
    column named as ``output`` is replaced.
    """
    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        found = [coder(vocabulary).encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))

    # Called non-deterministic so that Spark encodes once, however many columns are derived from the ids.
    return docs.withColumn(output, encoded.asNondeterministic()(F.col(text)))


def decode_texts(docs: DataFrame, vocabulary: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with ``output``: the text that the ids stand for, tokens joined by spaces.

    The vocabulary lower-cases texts and drops white space, so this is the text
    as the model sees it.  Null id lists count as empty.
    """
    @F.arrow_udf(StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([coder(vocabulary).decode(x.values.tolist() if x.is_valid else ()) for x in lists], pa.string())

    return docs.withColumn(output, decoded(F.col(ids)))
