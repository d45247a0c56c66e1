"""Operators that search or compare whole tables, against brute force and exact round trips."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import embedding_duplicates, near_duplicates, personal_data, secrets, warc
from strata.llm.components import connected_components
from strata.llm.spans import listing
from strata.session import run_dir


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 70), (70, 60), (80, 80)]
    random.Random(0).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = smallest_reachable({x for link in links for x in link}, links)
    assert found == {n: r for n, r in want.items() if n != r}


def test_near_duplicates_equal_brute_force(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(300)]
    texts = {i: random.choices(words, k=60) for i in range(20)}
    for i in range(20, 160):  # copies with a few changed words, chained
        texts[i] = list(texts[random.randrange(i)] if i % 3 else texts[0])
        for _ in range(random.randrange(5)):
            texts[i][random.randrange(60)] = random.choice(words)
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "one"), (None, "one")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    sets = {}
    for i, text in rows[:-1]:
        own = (text or "").lower().split()
        sets[i] = set(zip(own, own[1:])) if len(own) > 1 else set(own)
    links = [
        (a, b) for a in sets for b in sets
        if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0
    ]
    want = smallest_reachable(sets, links)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.component_id, r.n_shingles) == (want[r.doc_id], len(sets[r.doc_id]))
            assert r.kept == (r.component_id == r.doc_id)


def edited(rng, base, share):
    """A text made up for the test: ``base`` with a share of its words replaced."""
    return " ".join(f"x{rng.randrange(10**9)}" if rng.random() < share else w for w in base)


def test_rare_shingles_miss_no_pair_that_is_alike(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = [edited(rng, base, rng.choice([0.01, 0.05, 0.1])) for _ in range(60)]
    texts += [edited(rng, t.split()[: rng.choice([105, 120])], 0.03) for t in texts[:40]]
    texts += texts[:2]  # the same row twice and, below, two texts under one id
    rows = [(i if i < 100 else i - 100, t, i % 100) for i, t in enumerate(texts)] + [(3, texts[50], 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, root long")
    found = near_duplicates.rare_in_common(table, words=2, percent=80).select("x.doc_id", "y.doc_id")
    found = {frozenset(pair) for pair in found.collect()}

    sets = [(i, set(near_duplicates.shingles(t, 2).tolist())) for i, t, _ in rows]
    alike = {
        frozenset((i, j)) for i, a in sets for j, b in sets if i < j and 5 * len(a & b) >= 4 * len(a | b)
    }
    assert 100 < len(alike) and alike <= found


def test_a_large_group_that_is_not_alike_makes_few_pairs(spark):
    rng = random.Random(6)
    rows = []
    for i in range(4000):  # made-up texts that share most words
        words = [f"w{j}" for j in range(150)]
        for j in rng.sample(range(150), 10):
            words[j] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(words), i))
    a, b = (set(near_duplicates.shingles(rows[i][1], 2).tolist()) for i in (0, 1))
    assert 0.55 < len(a & b) / len(a | b) < 0.7
    table = spark.createDataFrame(rows, "doc_id long, text string, root long")
    # Of eight million pairs.
    assert near_duplicates.rare_in_common(table, words=2, percent=80).count() < len(rows)


def test_near_copies_of_one_text_are_compared_a_few_times_each(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{j}" for j in range(150)]
    rows = [(400, " ".join(base))]
    for i in range(400):  # made-up copies that are alike to the text they come from, but seldom to each other
        words = list(base)
        for j in rng.sample(range(150), 2):
            words[j] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    compared, similar = spark.sparkContext.accumulator(0), near_duplicates.similar

    @F.udf("boolean")
    def tally(a, b):
        compared.add(1)  # it takes both texts, so that it runs on pairs
        return True

    # The first leaders have to link most copies: otherwise each pair of the rest is compared.
    monkeypatch.setattr(near_duplicates, "FEW", 0.5)
    monkeypatch.setattr(near_duplicates, "similar", lambda a, b, *how: tally(a, b) & similar(a, b, *how))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id = 0").count() == len(rows)
    assert len(rows) <= compared.value + 1 < 10 * len(rows)


def test_each_band_takes_values_of_different_hash_functions():
    taken, functions = near_duplicates.BAND_VALUES, near_duplicates._HASHES.shape[1]
    assert sorted(taken.ravel()) == list(range(2 * functions))
    assert all(len(set(band % functions)) == near_duplicates.ROWS for band in taken)


def test_embedding_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(150, 16))
    vectors[50:120] = vectors[:70] + random.normal(size=(70, 16)) * 0.25
    vectors[120:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows += [(500 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_duplicates.link_embeddings(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    want = smallest_reachable(range(150), np.argwhere(close).tolist())
    for i in range(150):
        assert (found[i].n_links, found[i].component_id) == (close[i].sum(), want[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in range(500, 506))
    assert embedding_duplicates.link_embeddings(table.limit(0)).count() == 0


def test_embeddings_of_every_length_are_linked(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL", 50)  # the first length has several cells
    random, rows, want = np.random.default_rng(4), [], {}
    for length, n in ((16, 120), (8, 40), (5, 3)):
        vectors = random.normal(size=(n, length))
        vectors[n // 2 :] = vectors[: n - n // 2] + random.normal(size=(n - n // 2, length)) * 0.1
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        close = (unit @ unit.T >= 0.95).sum(axis=1) - 1
        assert close.any()
        want |= {len(rows) + i: c for i, c in enumerate(close)}
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embedding_duplicates.link_embeddings(table, reach=4.0).collect()
    assert {r.vec_id: r.n_links for r in found} == want


# The credentials and personal data below are made up for these tests.
def test_secrets_in_odd_texts(spark):
    rows = [
        (None, "token=abcdefgh1 é password: 'zzzzzzzzz'"),
        (1, None),
        (1, "f" * 100_000 + " AKIA" + "B" * 20),
        (3, "secret=token : abcdefgh"),
        (3, "🙂 PassWord=12345678"),
        (4, ""),
    ]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r[0] for r in found.select(listing(found.spans)).collect()) == sorted(
        ["assign:0:15,assign:18:38", "", "hex:0:100000,access:100001:100025", "", "assign:2:19", ""]
    )


def test_trigram_queries_hold_for_matching_texts():
    query = secrets.trigram_query(r"(?:abcd|x_?yz)[0-9]+end")
    assert query == [
        sorted([frozenset({"abc", "bcd"}), frozenset({"x_y", "_yz"}), frozenset({"xyz"})], key=sorted),
        [frozenset({"end"})],
    ]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []


def test_personal_data_is_found_learned_and_redacted(spark):
    rows = [
        (None, "a@b.c.@d.e x 1.2.3.400 001.02.3.0255 1.2.3.4.5.6.7.8"),
        (1, None),
        (2, "1" * 50_000 + " a" * 9),
        (3, "🙂 4111-1111-1111-1111 +1 (23) 456-7890 +"),
        (30, "please ring number 555-123-4567. ok 12345678"),
        *[(10 + i, f"please ring number +1 555 000 {1000 + i} now") for i in range(8)],
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs)
    spans = {r[0]: r[1] for r in found.select("doc_id", listing(found.spans)).collect()}
    assert spans[None] == "email:0:5,email:5:10,ip:23:36,ip:37:44,ip:45:52"
    assert spans[3] == "card:2:21,phone:22:38" and spans[1] == spans[2] == ""
    assert spans[30] == "context:19:31"
    text = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert text[3] == "🙂 <card> <phone> +" and text[1] is None and text[2] == rows[2][1]
    assert text[30] == "please ring number <context>. ok 12345678"


@pytest.mark.parametrize("split", [50, 777, 1 << 20])
def test_archives_read_back_whole_at_any_split(spark, split):
    rows = [(1, "http://a/\n", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "\x1f\x8b\x08 é"), (None, "u", "x" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"{run_dir(spark, 'test')}/pages")
    found = {r.record_id.rpartition(":")[2]: r for r in warc.read_archives(archives, split).collect()}
    assert len(found) == 5 and found["1"].payload == b"x" * 200
    assert found["2"].refers_to == found[""].refers_to == "urn:page:1" and found["2"].http_length == 200
    assert found["3"].payload == b"" and found["4"].payload.decode() == "\x1f\x8b\x08 é"


def test_every_range_of_an_archive_has_its_own_task(spark):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "sha2(string(id), 512) AS html").repartition(3)
    archives = warc.write_archives(pages, f"{run_dir(spark, 'test')}/pages")
    split = 10_000
    tasks = warc.read_archives(archives, split).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == sum(-(-r["size"] // split) for r in archives.collect()) > 8
    assert sum(r["count"] for r in tasks) == 400


def test_archived_pages_equal_brute_force(spark, tmp_path):
    long = "é" * 50  # 100 bytes
    texts = ["", None, long, long, long[1:] + "x", long[1:] + "x", "x" * 100_000, "WARC/1.1\r\n\r\n" * 9, long, "x" * 100_000]
    pages = [(20 - i, None if i % 2 else f"http://a/{i} b", text, "extra") for i, text in enumerate(texts)]
    schema = "page_id long, url string, html string, digest string"
    spark.createDataFrame(pages, schema).write.parquet(f"{tmp_path}/some/pages.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    want = set()
    for page, _, text, _ in pages:
        payload = (text or "").encode()
        first = min(p for p, _, t, _ in pages if (t or "") == (text or ""))
        shared = len(payload) >= 100 and first != page
        digest = hashlib.sha256(payload).hexdigest()
        want.add((page, len(payload), digest, "revisit" if shared else "response", first if shared else None))
    found = warc.archive_pages(spark, f"{tmp_path}/some").collect()
    assert len(found) == len(pages) and {tuple(r) for r in found} == want
    assert warc.archive_pages(spark, f"{tmp_path}/none").count() == 0


def test_one_whole_test_item_decides_and_short_answers_never_do(spark, tmp_path):
    items = [(1, "Which river flows through Cairo?"), (2, "yes"), (3, " ".join(f"w{i}" for i in range(30)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["so, which river flows through cairo", "yes " * 20, "oh yes, " * 20, "x " + items[2][1][8:60], "clean", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 4, 5]


def test_copies_are_dropped_by_id_and_text_together(spark):
    some = lambda start: " ".join(f"w{i}" for i in range(start, start + 30))
    rows = [
        (1, some(0)), (1, some(0)),  # one row, repeated
        (2, some(0)), (2, some(100)),  # a copy, and another text under its id
        (None, some(200)), (None, some(200)), (None, some(0)),
        (3, None), (4, None), (5, ""),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, some(0)), (2, some(100)), (None, some(200)), (3, None), (4, None), (5, "")]
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id and r.text) == want[:2]
    assert {(r.doc_id, r.text) for r in kept.collect()} == set(want) and kept.count() == len(want)


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    encoded = corpus_pipeline.run(spark, root).collect()
    ids = [r.doc_id for r in encoded]
    assert len(ids) == len(set(ids)) > 0 and all(r.exact for r in encoded)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0, name
        if name != "encoding":
            assert stage(spark, docs, root).columns == docs.columns
