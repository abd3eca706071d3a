"""Phrases, hard negatives and token files against plain versions and the tokenizers library."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import hard_negatives, phrases, token_files


def plain_phrases(rows, top, least, percent=80):
    times, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            for size in (1, 2, 3, 4):
                times[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, known in times.items():
        frequent = {p: n for p, n in known.items() if n >= least and len(p) > 1}
        inside = {q[i:i + size] for q, n in frequent.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                  if 100 * n >= percent * known[q[i:i + size]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("top, opening", [(1000, 8), (12, 1), (3, 1)])
def test_phrases_equal_a_plain_count(spark, top, opening):
    draw = random.Random(top)
    fixed = ["salt and pepper", "to be or not to be", "New York City Hall", "b b b b b", "a\tb", "café au lait"]
    words = ["the", "of", "salt", "be", "york", "Not", "ü", "x,", "b", "\x0b", "."]
    texts = [" ".join(draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 60))) for _ in range(400)]
    rows = [(draw.choice(["en", "de", None, "en"]), t) for t in texts] + [("en", None), ("fr", ""), (None, " "), ("en", texts[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    found = phrases.characteristic_phrases(docs, top=top, least_times=4, opening=opening).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, top, 4)


def test_phrases_of_no_documents(spark):
    assert phrases.characteristic_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_from_residues_are_exact():
    draw = np.random.default_rng(4)
    for largest, width in ((1, 1), (256, 64), (300, 2500), (1 << 28, 70), (1 << 30, 3)):
        a, b = (draw.integers(-largest, largest + 1, (7, width)) for _ in range(2))
        assert (hard_negatives.exact_scores(a, b) == np.array(a.astype(object) @ b.T.astype(object), np.int64)).all()
    with pytest.raises(OverflowError):
        hard_negatives.exact_scores(np.full((1, 2), 1 << 32), np.full((1, 2), 1 << 31))


def plain_negatives(rows):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in usable:
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
            for score, positive, _ in [s for s in scored if s[2] == label][:5]:
                inside = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
                found += [(i, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(inside, 1)]
    return sorted(found)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    draw = random.Random(8)
    rows = [(i, draw.randint(0, 2), [round(draw.gauss(0.1, 0.3), 1) for _ in range(4)]) for i in range(300)]
    rows += [(300, None, [1.0] * 4), (305, 1, None), (310, 1, [None, 1.0, 1.0, 1.0]), (315, 1, [float("nan")] * 4),
             (320, 1, [float("inf")] * 4), (325, 1, []), (330, 2, [0.0] * 4), (335, 9, [0.5] * 4), (340, 1, [0.5] * 7), (None, 1, [1.0] * 4)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, rank int").repartition(3)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_perfect_hash_numbers_without_gaps():
    for size in (0, 1, 2, 65, 10_000):
        keys = np.unique(np.random.default_rng(size).integers(-2**63, 2**63 - 1, size))
        numbers = token_files.PerfectHash.over(keys).numbers(keys)
        assert sorted(numbers.tolist()) == list(range(len(keys)))


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_word_ids_equal_the_library(vocabulary):
    library, encode, draw = Tokenizer.from_file(vocabulary), token_files.word_encoder(vocabulary), random.Random(2)
    latin = [chr(c) for c in range(0x180)] + list("–—‘’“”„…€")
    plain = list("aabcdeehinorst ,.'1éMSß")
    anything = [chr(c) for c in range(0x250, 0x3000)] + ["<|endoftext|>", "</w>", "\U0001F600"]
    for i in range(6000):
        text = "".join(draw.choices((latin, plain, plain + anything)[i % 3], k=draw.randint(0, 60)))
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
    for text in ("ab" * 5000, "1" * 3000, " " * 5000, "word " * 5000):
        assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_token_files_are_found_by_id(spark, vocabulary, tmp_path):
    library = Tokenizer.from_file(vocabulary)
    texts = [None, "", "one two", "long " * 3000, *(f"text number {i}" for i in range(400))]
    rows = [(i * 37 - 500, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, (None, "without an id"), rows[7]]], "doc_id long, text string, start string").repartition(4)
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, vocabulary, path)
    asked = spark.createDataFrame([(k,) for k, _ in rows] + [(None,), (-499,), (10**15,), (rows[3][0],)], "doc_id long")
    found = sorted(map(tuple, token_files.read_token_files(asked, path).select("doc_id", "start", "n_tokens", F.crc32("ids")).collect()))
    at, expected = len(library.encode("without an id", add_special_tokens=False).ids) + 1, []
    for place, (key, text) in enumerate(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected += [(key, at, len(ids), zlib.crc32(ids.tobytes()))] * (2 if place == 3 else 1)
        at += len(ids) * (2 if place == 7 else 1)
    assert found == expected
    one = list(token_files.token_files(spark, path).read(np.array([rows[2][0]])))
    assert one[0][2].tolist() == [*library.encode("one two", add_special_tokens=False).ids, 2]


def test_token_files_of_no_documents(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, vocabulary, f"file://{tmp_path}/none")
    assert token_files.read_token_files(spark.createDataFrame([(1,)], "doc_id long"), f"file://{tmp_path}/none").count() == 0
