"""Operators on single texts against plain versions and the tokenizers library."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm import packing, personal_data, quality, secrets, spans, subwords

# Texts, credentials, addresses and card numbers here are made up for the tests.
ODD = [None, "", "   \n\t", "a", "<|endoftext|> B <|startoftext|>it's 12½ ΑΣ İ ß \x1c \x85 😀 é", "ab" * 3000, "word " * 3000, "\U0001F600" * 50]


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, "card", m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
              if 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, "phone", m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_equals_plain_patterns():
    draw = random.Random(3)
    parts = ["@", "+", "1", "25", ".", "-", " ", "a", "b.c", "4111111111111111", "10.2.3.4", "256", "(", ")", "😀", "://"]
    made = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(5000)]
    for text in [*ODD, *made, "9" * 50_000, "a@" * 20_000]:
        found = [s for s in personal_data.personal_spans(text) if s[0] in ("email", "ip", "card", "phone")]
        if not text or len(text) < 20_000:
            assert found == base_spans(text)


def test_personal_data_by_cue_and_link():
    text = "IBAN: DE89370400440532013000, account no. 12345678; ftp://joe:pw@host.example/x and erssnors 123456789"
    assert [text[a:b] for kind, a, b in personal_data.personal_spans(text) if kind in ("account", "login_url")] == \
        ["DE89370400440532013000", "12345678", "ftp://joe:pw@host.example/x"]


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "to a.b@c.org now", "x"), (2, None, None), (3, "clean", "y")], "doc_id long, text string, personal_spans string")
    rows = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert [rows[i].text for i in (1, 2, 3)] == ["to [email] now", None, "clean"]
    found = personal_data.find_personal_data(docs)
    assert found.columns == docs.columns
    assert found.where("size(personal_spans) > 0").count() == 1


def plain_secrets(text):
    text, found = text or "", []
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_secrets_and_ledger(spark, tmp_path):
    draw = random.Random(5)
    parts = ["secret", "Token", "=", ": ", '"', "abc", "0123456789abcdef", "AKIA", "ABCDEFGHIJKLMNOP", " ", "é😀", "api_key", "x"]
    texts = [*ODD, "secret=token: abcdef12", *("".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(300))]
    versions = spark.createDataFrame([(i, t, "b") for i, t in enumerate([*texts, *texts[:20]])], "path long, text string, blob string")
    ledger = str(tmp_path / "ledger")
    rows = secrets.scan_secrets(versions.where("path % 2 = 0"), ledger).count()
    assert rows == versions.where("path % 2 = 0").count()
    before = spark.read.parquet(ledger).count()
    found = secrets.scan_secrets(versions, ledger).select("text", spans.listed(secrets_column()).alias("found")).collect()
    assert len(found) == versions.count()
    assert all(r.found == plain_secrets(r.text) for r in found)
    after = spark.read.parquet(ledger)
    assert after.count() == after.select("blob").distinct().count() > before
    secrets.scan_secrets(versions, ledger)
    assert spark.read.parquet(ledger).count() == after.count()
    assert secrets.scan_secrets(versions.limit(0), ledger).count() == 0


def test_secrets_of_a_text_full_of_them(spark):
    """Made-up digests and tokens, 15,000 in one text."""
    text = " ".join(f"token=abc{i:04d}" if i % 5 == 0 else f"{i:032x}" for i in range(15_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert docs.select(spans.listed(secrets.secret_spans(docs["text"]))).first()[0] == plain_secrets(text)


def secrets_column():
    from pyspark.sql import functions as F

    return F.col("secret_spans")


def test_subwords_equal_the_library(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(9)
    letters = "aabcdeehinorst ,.'1é中ZQ\n"
    texts = [*ODD, *("".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(500))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    coded = subwords.decode_texts(subwords.encode_texts(docs, path), path).collect()
    for row in coded:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_whole(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, *("some words to pack " * n for n in range(60))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    pieces = packing.pack_documents(docs, path, length=64).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        by_doc.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert by_doc[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for number, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 64 or number == max(by_sequence)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_quality_ranks_held_out_rows(spark):
    draw = random.Random(1)
    words = ["river", "stone", "the", "of", "and", "walks", "morning", "green", "letter", "house", "small", "under"]
    good = [" ".join(draw.choices(words, k=40)) + "." for _ in range(200)]
    bad = ["BUY!! " * 30 if i % 2 else " | ".join(draw.choices(words, k=30)) + " $$$" for i in range(100)]
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(model).alias("s")).collect()}
    held = [(scored[i] >= 0.5) == bool(q) for i, _, q in rows if i % 3 == 0]
    assert np.mean(held) > 0.95
    assert all(0 <= s <= 1 for s in scored.values())


@pytest.mark.parametrize("label", [0, 1])
def test_quality_with_one_kind_of_label_or_none(spark, label):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, label)], "doc_id long, quality int")
    assert docs.where(quality.quality_score(quality.fit_quality(docs, labels)) >= 0.5).count() == 2 * label
    assert docs.where(quality.quality_score(quality.fit_quality(docs, labels.limit(0))) >= 0.5).count() == 2
