"""Ranked search, quality rules and whitening, against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import quality_rules, ranked_search, whitening


def brute_force_search(docs, items):
    """item number, rank, doc_id and score, from every pair."""
    texts = [(i, Counter(ranked_search.terms((t or "").encode()))) for i, t in docs]
    n, length = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    holding = Counter(term for _, c in texts for term in c)
    found = []
    for number, (_, text) in enumerate(items):
        wanted, scores = Counter(ranked_search.terms((text or "").encode())), []
        for doc_id, own in texts:
            score = 0
            for term in wanted.keys() & own.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                damping = 25 + 75 * own.total() * n // length
                score += wanted[term] * weight * (10**9 * own[term] // (1000 * own[term] + 8 * damping))
            if score:
                scores.append((-score, doc_id))
        found += [(number, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return found


def test_terms_keep_letters_and_digits_of_any_alphabet():
    assert ranked_search.terms("A_b-Ça9 É\tz\x7f!".encode()) == [b"a", b"b", "Ça9".encode(), "É".encode(), b"z"]


@pytest.mark.parametrize("bits", [16, 1])  # filters that are nearly always right, and that are often wrong
def test_search_equals_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(ranked_search, "BITS", bits)
    monkeypatch.setattr(ranked_search, "BLOCK", 100)
    random.seed(5)
    words = [f"w{int(random.paretovariate(0.7))}" for _ in range(5000)]
    docs = [(i, " ".join(random.choices(words, k=random.choice([1, 5, 50, 300])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, " ,. "), (2003, "w1 " * 30_000)]
    items = [(i, " ".join(random.choices(words, k=random.choice([1, 10, 30])))) for i in range(25)]
    items += [(90, None), (91, "nowhere"), (92, docs[7][1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, questions string")
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    number = {item: n for n, (item, _) in enumerate(items)}
    assert sorted((number[r.item_id], r.rank, r.doc_id, r.score) for r in found) == brute_force_search(docs, items)


def test_search_in_groups_of_questions_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUESTIONS", 5)
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (1, "owl"), (None, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "fox"), ("a", "fox"), (None, "owl")], "item_id string, text string")
    found = sorted((r.item_id or "", r["rank"], r.doc_id or 0) for r in ranked_search.search(docs, items).collect())
    assert found == [("", 1, 1), *sorted([("a", 1, 0), ("a", 2, 1), ("a", 3, 1)] * 2)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def brute_force_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)})


def test_repeated_words_equal_brute_force():
    random.seed(6)
    for size in [*range(12), 40, 300]:
        words = random.choices([b"a", b"b"], k=size)
        assert quality_rules.repeated_words(words) == brute_force_repeats(words)


def test_ledger_policies_and_ablations(spark):
    clean = " ".join(f"word{chr(97 + i)}" for i in range(20))
    rows = [
        (1, clean), (1, clean), (None, "é ü a"), (3, None), (4, ""),
        (5, clean.replace(" ", " # ")), (6, "x y z\n" * 20_000), (7, clean + "\nb\n \n\nb\nb \n"),
    ]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, n_words int")
    ledger = quality_rules.quality_ledger(docs)
    found = {r.doc_id: r for r in ledger.withColumn("kept", ~quality_rules.fails("2")).collect()}
    assert found[1].kept and found[7].kept and not any(found[i].kept for i in (None, 3, 4, 5, 6))
    assert (found[None].n_words, found[None].word_chars) == (2, 4)
    assert (found[5].n_symbols, found[7].n_dup_lines, found[3].failed) == (19, 1, quality_rules.bits(["few_words"]))
    assert found[6].n_repeat_words == found[6].n_words == 60_000
    effects = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(ledger, "2").collect()}
    assert effects["few_words"] == (3, 3) and effects["symbols"] == (1, 1) and effects["shouts"] == (0, 0)
    assert effects["repeated_words"] == (1, 0) and len(effects) == len(quality_rules.RULES)
    empty = quality_rules.quality_ledger(docs.limit(0))
    assert empty.count() == 0 and {r.failed for r in quality_rules.ablations(empty, "base").collect()} == {0}


@pytest.mark.parametrize("spectrum", [np.arange(40, 0, -1.0), np.repeat([9.0, 9.0, 1.0, 0.0], 10)])
def test_principal_components_equal_the_library(spectrum):
    turned = np.linalg.qr(np.random.default_rng(7).normal(size=(40, 40)))[0]
    matrix = turned @ np.diag(spectrum) @ turned.T
    values, vectors = whitening.principal_components(matrix, 25)
    assert np.allclose(values, np.sort(spectrum)[::-1][:25], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(25), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10)


def test_whitened_embeddings_equal_brute_force(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist())]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 6, [inf] * 6, [None] * 6]
    rows += [(900 + i, v) for i, v in enumerate(odd)] + [(950, [1.0, 2.0]), (951, [1.0, 4.0]), (952, [1e300] * 3)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(table, components=4).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    own = found[found.vec_id.isna() | (found.vec_id < 900)].sort_values(["vec_id", "component"])
    assert len(own) == 4 * 301 and set(own.n) == {301} and own.identity_error.max() < 1e-9
    whitened = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = own.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign(got[0] * whitened[0]), whitened, atol=1e-8)
    assert np.allclose(own.explained[:4], values[::-1][:4] / values.sum())
    assert own.deviation.to_list()[::4] == [int(((301 * r - x.sum(axis=0)) ** 2).sum()) for r in x]
    short = found[found.vec_id.isin([950, 951])].sort_values(["component", "vec_id"])
    assert np.allclose(short.whitened[:2].abs(), 1) and short.whitened[-2:].isna().all()
    assert found[found.vec_id == 952].whitened.isna().all() and not found.vec_id.between(900, 904).any()
    assert whitening.whiten(table.limit(0)).count() == 0
