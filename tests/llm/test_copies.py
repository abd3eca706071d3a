"""Duplicate texts, vectors and pages against brute-force versions on small built rows."""

import base64
import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import archives, exact_copies, near_documents, near_vectors, paragraphs, passages, shingles as shingled

DOCS = "doc_id long, text string, kept string, item int"


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


def near_texts(seed=2):
    """Made-up documents: groups of edited copies, exact copies, short and empty texts."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One two", "one  TWO", "x"]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([8, 40, 150]))
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts + texts[-3:]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_documents_equal_brute_force(spark):
    texts = near_texts()
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = components(range(len(sets)), links)
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    for r in near_documents.near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    left = near_documents.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(label.values()))


def test_edited_copies_that_are_near_their_original_only(spark):
    """Made-up words: each copy overlaps the original by 0.85, and most other copies by less than 0.75."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(404)]
    texts = []
    for n in range(200):
        copy = list(base)
        for place in draw.sample(range(5, 395, 6), 7):
            copy[place] = f"edit{n}-{place}"
        texts.append(" ".join(copy))
    texts.insert(120, " ".join(base))
    sets = [shingles(t) for t in texts]
    overlap = lambda a, b: len(a & b) / len(a | b)
    assert all(overlap(s, sets[120]) > 0.8 for s in sets)
    assert np.mean([overlap(a, b) < 0.75 for a, b in combinations(sets, 2)]) > 0.8
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    assert {r.component_id for r in near_documents.near_duplicates(docs).collect()} == {0}


def test_blocks_cover_all_pairs_of_a_bucket(spark):
    """30 members of two to a group, with equal signatures."""
    name = lambda i: bytearray([i])
    members = spark.createDataFrame([(name(i), name(i // 2), 7, 30) for i in range(30)], "item binary, group binary, bucket long, n long")
    sets = spark.createDataFrame([(name(i), 100, bytearray(256)) for i in range(30)], "item binary, size long, sketch binary")
    for block_rows in (4, 100):
        found = shingled._own_centres(members, sets, 75, None, block_rows).collect()
        pairs = {tuple(sorted((r.item[0], r.centre[0]))) for r in found}
        assert pairs == {(a, b) for a, b in combinations(range(30), 2) if a // 2 != b // 2}
        few = shingled._own_centres(members, sets, 75, 3, block_rows).collect()
        assert len(few) <= 3 * 30 and len({r.item[0] for r in few}) >= 28


def test_all_pairs_give_the_same_groups(spark):
    """Made-up words: chains of texts that each change a little more."""
    draw, texts = random.Random(11), []
    for chain in range(6):
        words = [f"c{chain}-{i}" for i in range(120)]
        for step in range(12):
            texts.append(" ".join(words))
            words[draw.randrange(120)] = f"new{chain}-{step}"
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    groups = lambda nearest: sorted(sorted(r.ids) for r in shingled.similar_texts(rows, 40, 5, nearest=nearest)
                                    .groupBy("group").agg(F.collect_list("id").alias("ids")).collect())
    assert groups(1) == groups(None) == [list(range(12 * i, 12 * i + 12)) for i in range(6)]


def test_texts_that_are_nearly_similar_are_not_stored_in_pairs(spark, monkeypatch):
    """Made-up words: 60 texts that overlap by less than 0.8 with each other, but for three pairs."""
    draw, texts = random.Random(3), []
    for n in range(57):
        words = [f"w{i}" for i in range(300)]
        for place in draw.sample(range(5, 290, 6), 5):
            words[place] = f"edit{n}-{place}"
        texts.append(" ".join(words))
    texts += [t + " and more" for t in texts[:3]]
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(60), 2) if 100 * len(sets[a] & sets[b]) >= 88 * len(sets[a] | sets[b])]
    assert 3 <= len(links) < 60
    label, rows, kept = components(range(60), links), [], shingled.stored

    def counted(table, name, path=None):
        found = kept(table, name, path)
        rows.append(found.count() if "edges" in name or name == "links" else 0)
        return found

    monkeypatch.setattr(shingled, "stored", counted)
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for nearest, block_rows in ((2, 7), (None, 4000)):
        found = shingled.similar_texts(table, 40, 5, 88, nearest, block_rows).groupBy("group").agg(F.collect_list("id").alias("ids")).collect()
        assert sorted(sorted(r.ids) for r in found) == sorted([i for i in range(60) if label[i] == low] for low in set(label.values()))
    assert max(rows) <= 2 * 60


def test_helper_columns_keep_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "a b", "kept"), (2, "a b", "gone"), (3, "c", "kept")], "doc_id long, text string, text_sha256 string")
    for drop in (near_documents.drop_near_duplicates, exact_copies.drop_exact_copies):
        left = drop(docs)
        assert left.columns == docs.columns and {(r.doc_id, r.text_sha256) for r in left.collect()} == {(1, "kept"), (3, "kept")}


def test_near_documents_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", "", 1), (4, "A B C", "", 1), (None, "alone here", "", 1)], DOCS)
    kept = sorted((str(r.doc_id), r.component_id, r.kept) for r in near_documents.near_duplicates(docs).collect()
                  if r.component_id is not None)
    assert kept == [("4", 4, True), ("None", 4, False)]
    assert near_documents.near_duplicates(docs.limit(0)).count() == 0


def test_unique_texts_stay_beside_near_copies_with_their_id(spark):
    rows = [(4, "A B C", "", 1), (None, "a b c", "", 1), (None, "alone here", "", 1), (5, "a  b c", "", 1), (5, "another one", "", 1)]
    left = near_documents.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(r.text for r in left.collect()) == ["A B C", "alone here", "another one"]


@pytest.mark.parametrize("capacity, key_bits", [(50_000, 64), (2, 64), (2, 3), (5, 1)])
def test_exact_copies_equal_grouping(spark, capacity, key_bits):
    """Keys of few bits make different texts collide."""
    texts = [None, "", " ", "a b", "ab", "a  b", "c", "C", "é😀 x", "é😀x", *(f"t {i % 9}" for i in range(30))]
    body = [re.sub(r"[\x20\x09-\x0D]+", "", t or "") for t in texts]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    rows = exact_copies.exact_copies(docs, capacity, key_bits).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, b in enumerate(body) if b == body[r.doc_id]]
        keep = min(same, key=lambda i: (-len(texts[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(body[r.doc_id].encode()).hexdigest()


def test_directory_names_one_bucket_for_each_slot(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "k", 1) for i in range(400)], DOCS)
    index = exact_copies.copy_index(docs, capacity=20)
    slots = index.directory.collect()
    assert len({r.slot for r in slots}) == len(slots) <= 2 ** index.depth
    assert all(r.slot >> (index.depth - r.depth) == r.bucket for r in slots)
    sizes = {(r.depth, r.bucket): r["count"] for r in index.entries.groupBy("depth", "bucket").count().collect()}
    assert sum(sizes.values()) == 400 and max(sizes.values()) <= 20
    assert sizes.keys() == {(r.depth, r.bucket) for r in slots}
    assert index.chains.isEmpty()


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(1, "same text", "k", 1)] * 3 + [(2, "sametext", "k", 1), (1, "other", "k", 1), (None, "no id", "k", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == ["no id", "other", "same text"]
    assert exact_copies.drop_exact_copies(docs.limit(0)).count() == 0


def test_repeated_paragraphs(spark):
    draw = random.Random(4)
    passage = " ".join(f"p{draw.randrange(900)}" for _ in range(60))
    edited = passage.replace(passage.split()[5], "changed")
    other = " ".join(f"q{i}" for i in range(50))
    texts = ["intro\n" + passage, f"{edited}\nend", other, None, "", f"short line\n{passage}\n{passage}"]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    found = paragraphs.repeated_paragraphs(docs).collect()
    assert sorted((r.doc_id, r.start, r.removed) for r in found) == \
        [(0, 6, False), (1, 0, True), (5, 11, True), (5, 12 + len(passage), True)]
    assert {(r.group_id, r.group_size) for r in found} == {(0, 4)}
    assert all(texts[r.doc_id][r.start:r.end] in (passage, edited) for r in found)
    assert paragraphs.repeated_paragraphs(docs.limit(0)).count() == 0


def test_passages_inside_other_lines(spark):
    """Made-up texts of random words share passages of 50 words in the middle of long lines or wrapped into short ones."""
    draw = random.Random(8)
    fill = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    texts, planted = [], {}
    for passage in range(40):
        shared = fill(50)
        for copy in range(3):
            words = shared.split()
            inside = "\n".join(" ".join(words[i:i + 9]) for i in range(0, 50, 9)) if copy == 2 else shared
            texts.append(f"{fill(70)} {inside} {fill(60)}\n{fill(30)}")
            planted[len(texts) - 1] = passage
    clean = range(len(texts), len(texts) + 40)
    texts += [fill(150) for _ in clean] + [None, "", "a " * 5000, "\n" * 50]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)).collect()
    assert all(planted[r.doc_id] == planted[r.group_id] for r in found)
    whole = {r.doc_id for r in found if len(texts[r.doc_id][r.start:r.end].split()) >= 20 and r.group_size >= 3}
    assert len(whole & {i for i in planted if i % 3 < 2}) >= 0.95 * 80
    assert {r.removed for r in found if r.doc_id % 3 == 1} == {True}


def test_texts_are_cut_into_pieces_once_per_reading(spark, monkeypatch):
    plans, kept = {}, passages.stored

    def noted(table, name, path=None):
        plans[name] = table._jdf.queryExecution().optimizedPlan().toString()
        return kept(table, name, path)

    monkeypatch.setattr(passages, "stored", noted)
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate([text, None, "", f"{text} end"])], DOCS)
    assert {r.doc_id for r in passages.recurring_passages(docs, 20).collect()} == {0, 3}
    assert [len(re.findall("ArrowEvalPython|MapInArrow", plans[name])) for name in ("recurring-pieces", "places")] == [1, 1]


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    rows, label = [], {}
    for group in range(60):
        centre = draw.normal(size=16)
        for _ in range(draw.integers(1, 12)):
            rows.append((centre + draw.normal(size=16) * draw.choice([0, 0.05, 0.2])).tolist())
    rows += [rows[0], [2 * x for x in rows[0]]]
    labels = [i % 2 for i in range(len(rows))]
    units = np.array([np.array(np.float32(r), float) / np.linalg.norm(np.float32(r).astype(float)) for r in rows])
    linked = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    label = components(range(len(rows)), list(zip(*np.nonzero(linked))))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None, 1.0], rows[0]]
    made = [(i, v, k, 1) for i, (v, k) in enumerate(zip(rows, labels))] + \
        [(1000 + i, v, None if v is rows[0] else 0, 1) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int, item int").repartition(4)
    found = {r.vec_id: r for r in near_vectors.near_vectors(vectors, block_rows=5).collect()}
    assert len(found) == len(made)
    exact = [found[i].n_links == linked[i].sum() and found[i].component_id == label[i] for i in range(len(rows))]
    assert np.mean(exact) >= 0.98
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all((found[1000 + i].n_links, found[1000 + i].component_id, found[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(odd)))
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0


def test_near_vectors_of_a_tiny_table(spark):
    made = [(1, [1.0, 0.0], 0, 1), (2, [1.0, 0.1], 0, 1), (3, [0.0, 1.0], 0, 1)]
    vectors = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int, item int")
    found = near_vectors.near_vectors(vectors).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_near_vectors_of_a_noisy_group_with_a_third_of_the_rows(spark):
    draw = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    group = np.sqrt(0.95) * unit(draw.normal(size=(1, 64))) + np.sqrt(0.05) * unit(draw.normal(size=(700, 64)))
    rows = np.float32(np.concatenate([group, unit(draw.normal(size=(1400, 64)))]))
    units = unit(rows.astype(float))
    links = (units @ units.T >= 0.93).sum() - len(rows)
    vectors = spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<float>, label int, item int")
    assert 0.99 * links <= sum(r.n_links for r in near_vectors.near_vectors(vectors).collect()) <= links


def test_archives_round_trip_and_pushed_filters(spark, tmp_path):
    html = ["<p>é😀</p>", None, "", "same", "same", "same", "WARC/1.1\r\n\r\nnot a record", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, size int")
    path = str(tmp_path / "archives")
    archives.write_archives(pages.repartition(3), path)
    records = archives.read_archives(spark, path)
    found = {int(r.record_id[10:-1]): r for r in records.collect()}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        r = found[i]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if last == i else ("revisit", f"<urn:page:{last}>"))
        assert (bytes(r.payload) if r.payload is not None else None) == (payload if last == i else None)
    revisits = archives.read_archives(spark, path, payload=False).where("record_type = 'revisit' and target_uri like 'http://a.example/3%'")
    assert "Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()
    assert [r.target_uri for r in revisits.collect()] == ["http://a.example/3%20x"]


def test_members_compared_with_all_candidates_are_not_asked_again(spark, monkeypatch):
    """Made-up words: a chain of texts that each change a little more, so that one centre doesn't reach all."""
    turns, kept = [], shingled._own_centres
    monkeypatch.setattr(shingled, "_own_centres", lambda *given: turns.append(1) or kept(*given))
    words, texts = [f"w{i}" for i in range(120)], []
    for step in range(40):
        words[step * 3] = f"x{step}"
        texts.append(" ".join(words))
    found = shingled.similar_texts(spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1), 16, 3, nearest=100).collect()
    assert len(found) == 40 and len({r.group for r in found}) == 1
    assert len(turns) == 1
