"""Operators on single texts, against brute force, exact libraries and held-out labels."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import bpe, decontamination, language_model, quality_classifier, token_counts
from strata.session import shared_dir

SCHEMA = "doc_id long, text string, n_chars long, n_words string, ids string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, repeats, a very long text, and columns named like results."""
    rows = [(None, "no id"), (1, None), (2, ""), (3, "a b " * 30_000), (4, "same"), (4, "same")]
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    with open(path, encoding="utf-8") as f:
        return bpe.BytePairs(f.read()), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab '\n\t<|>é１", max_size=300))
def test_bpe_equals_the_tokenizers_library(vocabulary, text):
    own, library = vocabulary
    ids = own.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == text


@pytest.mark.parametrize("text", ["a" * 5000, "=" * 900 + " the", "x<|endoftext|> y", " \n a  b"])
def test_bpe_of_long_words_and_special_tokens(vocabulary, text):
    own, library = vocabulary
    assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_bpe_round_trip_of_a_table(odd):
    rows = bpe.tokenize(odd, keep=["text"]).collect()
    assert len(rows) == 6 and all(r.decoded == (r.text or "") for r in rows)
    assert bpe.tokenize(odd.limit(0)).count() == 0


def test_token_counts_are_those_of_the_best_segmentation():
    scores = {"a": -1.0, "ab": -1.5, "b": -2.0, "ba": -1.2, "abab": -9.0, " ": -1.0, " a": -1.1}

    def best(word):
        if not word:
            return 0.0, 0
        found = [(-19.0 + (x := best(word[1:]))[0], x[1] - len(word[0].encode()))]
        for piece, score in scores.items():
            if word.startswith(piece):
                rest = best(word[len(piece) :])
                found.append((score + rest[0], rest[1] - 1))
        return max(found, key=lambda x: (round(x[0], 9), x[1]))

    words = {"".join(random.Random(i).choices("ab é", k=i % 9 + 1)) for i in range(200)}
    counter = token_counts.UnigramCounter(scores)
    counter.learn(words)
    assert counter.counts == {w: -best(w)[1] for w in words}


def test_token_counts_of_odd_rows(odd):
    found = {r.doc_id: r for r in token_counts.count_tokens(odd).collect()}
    assert found[1].n_tokens == found[2].n_tokens == 0 and found[3].n_words == 60_001
    assert found[None].n_tokens > 0


def brute_hits(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    words, hit, named = split(text), set(), set()
    for item, content in items:
        own = split(content)
        for at in range(max(1, len(own) - 9) if own else 0):
            window = own[at : at + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    named.add(item)
    return len(words), len(hit), sorted(named)


def test_benchmark_hits_equal_brute_force():
    random.seed(1)
    some = lambda n: " ".join(random.choices(["a", "B", "é,", "c."], k=n))
    items = [(str(i), some(random.randint(0, 14))) for i in range(30)]
    scanner = decontamination.BenchmarkScanner(items)
    for n in range(60):
        text = some(n) + random.choice(["", items[n % 30][1]])
        n_words, runs, named = scanner.scan(text.encode())
        assert (n_words, sum(b - a for a, b in runs), named) == brute_hits(text, items)


def test_benchmark_spans_are_offsets_in_the_original(spark, odd):
    passage = "Über one, two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(9, f"🙂 so -- {passage.upper()}!", 1, "", "")], SCHEMA)
    items = spark.createDataFrame([(1, passage.replace("Ü", "Ü")), (2, None)], "item_id long, text string")
    docs = docs.withColumn("text", docs.text)
    found = {r.doc_id: r for r in decontamination.find_contamination(docs.union(odd), items).collect()}
    assert found[9]["items"] == ["1"] and found[9].n_hit == 11
    assert [tuple(s) for s in found[9].spans] == [(8, 8 + len(passage))]
    assert found[1].n_words == 0 and found[None].n_hit == 0


def test_quality_scores_hold_on_unseen_labels(spark, data_root, odd):
    root = os.path.join(data_root, "sf0.01")
    scored = quality_classifier.document_quality(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality IS NOT NULL")
    judged = scored.where("held_out").join(labels, "doc_id").selectExpr(
        "avg(int(predicted = quality))", "count(*)"
    )
    right, n = judged.first()
    assert n > 30 and right > 0.9
    none = labels.select("doc_id", "quality").limit(0)
    assert {r[0] for r in odd.select(quality_classifier.score_quality(odd, none)).collect()} == {0.5}


def test_repeated_rows_teach_nothing_more(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    once, often = (quality_classifier.learn(d, labels, 40) for d in (docs, docs.union(docs).union(docs)))
    assert np.array_equal(once.weights, often.weights) and np.array_equal(once.vectors, often.vectors)


def test_factorisation_machine_sums_all_pairs():
    rows = [([float(i)] * quality_classifier.N_STATISTICS, [i, i + 1], [0.6, 0.8]) for i in range(40)]
    model = quality_classifier.fit(rows, [i % 2 for i in range(40)])
    at, x = model.inputs(*rows[3])
    pairs = sum(
        model.vectors[at[i]] @ model.vectors[at[j]] * x[i] * x[j]
        for i in range(len(at))
        for j in range(i)
    )
    assert abs(model.margin(at, x)[0] - (model.bias + model.weights[at] @ x + pairs)) < 1e-9


END = b" "  # no word has a space


def words_of(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("size", [5, 64, 1 << 20])
def test_tokens_are_told_apart_by_their_words_alone(monkeypatch, size):
    monkeypatch.setattr(language_model, "READ", size)
    texts = ["a bc", None, "", " Bc\x1f\tA\x0b", "cb", "ünï\u00a0x é", "long" * 50 + " a", "x", "a", " \n ", "LONG" * 50, "É a"]
    found = {}
    for array in (pa.array(texts), pa.array(["gone", *texts])[1:]):
        hashes, n_texts = [], 0
        for tokens, ends in language_model.read_tokens(array):
            hashes += tokens[1:].tolist()
            n_texts += len(ends)
        split = [word for text in texts for word in [*words_of(text), END]]
        assert len(hashes) == len(split) and n_texts == len(texts)
        for word, number in zip(split, hashes):
            assert found.setdefault(word, number) == number
    assert len({*found.values()}) == len(found)


def test_language_model_prefers_words_in_learned_order(spark, odd):
    train = spark.createDataFrame([(i, "the cat sat on the mat " * 9) for i in range(20)], "doc_id long, text string")
    texts = [(7, "the cat sat"), (8, "sat the cat the"), (9, "xqz vvk")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs.union(odd.select("doc_id", "text")), train).collect()}
    assert found[7].score > found[8].score and found[7].score > found[9].score
    assert found[7].n_known == 4 and found[9].n_known == 1
    assert found[1].n_tokens == found[2].n_tokens == 1 and found[1].train_tokens == 20 * 55
    empty = language_model.score_texts(docs, train.limit(0)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score == 0 for r in empty)


def test_language_model_keeps_no_work_tables_or_shuffle_files(spark):
    docs = spark.createDataFrame([(i, f"the cat sat on the mat {i % 7} " * 9) for i in range(40)], "doc_id long, text string")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    folder = os.path.join(shared_dir(spark), "strata")
    before = {*os.listdir(folder)} if os.path.isdir(folder) else set(), shuffled()
    scored = language_model.score_texts(docs, docs)
    (own,) = {*os.listdir(folder)} - before[0]
    assert {x for x in os.listdir(f"{folder}/{own}") if any(files for *_, files in os.walk(f"{folder}/{own}/{x}"))} == {"scored", "others"}
    assert not shuffled() - before[1]
    assert scored.count() == 40


def test_base_scores_equal_brute_force_and_states_beat_them(spark, data_root, monkeypatch):
    # At this share most words are rare, so their counts are joined.
    monkeypatch.setattr(language_model, "COMMON", 1e-4)
    root = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    split = {i: [*words_of(t), END] for i, t in texts.items()}
    learned = {i for i in split if zlib.crc32(str(i).encode()) % 7 != 2}
    counts = Counter(w for i in learned for w in split[i])
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.document_scores(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in split[r.doc_id])
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        assert r.n_known == sum(w in counts for w in split[r.doc_id])
        assert r.held_out == (r.doc_id not in learned) and r.train_tokens == total
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def tree_by_definition(texts):
    """log10 of each word's probability after a state, less that of the word alone."""
    after, alone = {}, Counter(w for t in texts for w in t[1:])
    for text in texts:
        for length in range(1, language_model.DEPTH + 1):
            for at in range(length, len(text)):
                after.setdefault(tuple(text[at - length : at]), Counter())[text[at]] += 1
    size, smoothing = sum(alone.values()) + len(alone) + 1, language_model.SMOOTHING

    def gain(state, word):
        if not state:
            return 0.0
        total = sum(after.get(state, Counter()).values())
        listed = {w: n for w, n in after.get(state, Counter()).items() if n > 1}
        others = total - sum(listed.values())
        left = (others + smoothing) / (total + smoothing)
        saved = others * math.log(left)
        for w, n in listed.items():
            before = (alone[w] + 1) / size * 10 ** gain(state[1:], w)
            saved += n * math.log((n / (total + smoothing) + left * before) / before)
        shorter = gain(state[1:], word)
        if not listed or saved < language_model.DIVERGENCE * total:
            return shorter
        own = (alone[word] + 1) / size
        return math.log10(listed.get(word, 0) / (total + smoothing) / own + left * 10**shorter)

    return gain, alone, size


def assert_scores_equal_definition(spark, texts, learned):
    """Score all texts with a model of the first ones, and return its definition."""
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, docs.where(f"doc_id < {learned}")).collect()}
    split = [[END, *words_of(t), END] for t in texts]
    gain, alone, size = tree_by_definition(split[:learned])
    for i, text in enumerate(split):
        states = [tuple(text[max(0, at - language_model.DEPTH) : at]) for at in range(1, len(text))]
        want = sum(map(gain, states, text[1:]))
        assert math.isclose(found[i].score - found[i].base_score, want, rel_tol=1e-9, abs_tol=1e-9)
    return gain, alone, size


@pytest.mark.parametrize("common", [1e-6, 0.02])
def test_scores_equal_the_whole_tree_however_rare_its_runs(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    random.seed(5)
    phrases = [" ".join(f"w{random.randrange(40)}" for _ in range(4)) for _ in range(25)]
    texts = [" ".join(random.choices(phrases, k=random.randrange(9))) for _ in range(60)]
    assert_scores_equal_definition(spark, [*texts, "w1 unseen w2 w3"], 50)


def test_workers_count_runs_in_small_parts(monkeypatch):
    monkeypatch.setattr(language_model, "HELD", 2000)
    random.seed(6)
    texts = pa.array([" ".join(f"w{random.randrange(10**6)}" for _ in range(500)) for _ in range(40)])
    made = []

    class Texts:
        """Runs what would run in a worker."""

        select = groupBy = lambda self, *_: self
        applyInArrow = lambda self, *_: made

        def mapInArrow(self, count, _):
            made.extend(count(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
            return self

    found = pa.Table.from_batches(language_model.count_runs(Texts(), range(1, 3), 9))
    assert max(batch.num_rows for batch in made) <= language_model.PART
    assert max(batch.nbytes for batch in made) < found.nbytes / 10
    assert language_model.unpack(found, "words")[1].sum() == 40 * 501


def test_keys_that_differ_in_their_last_bits_are_told_apart():
    keys = np.array([5, 4, 1 << 63, 5, 6, 4, (1 << 63) + 1, 1 << 63], np.uint64)
    order, first = language_model.groups_of(keys)
    assert keys[order].tolist() == sorted(keys.tolist())
    assert keys[order[first]].tolist() == sorted({*keys.tolist()})
    assert all(len(x) == 0 for x in language_model.groups_of(keys[:0]))


def test_suffix_tree_distributions_sum_to_one(spark):
    words = [*"abcd", "unseen"]
    texts = ["a b a c a b a b d " * 20, *map(" ".join, itertools.product(words, repeat=3))]
    gain, alone, size = assert_scores_equal_definition(spark, texts, 1)
    symbols = [END, *(w.encode() for w in words)]
    assert sum(gain((x,), b"b") != 0 for x in symbols) > 1
    assert sum(gain((x, y), b"b") != gain((y,), b"b") for x in symbols for y in symbols) > 1
    for state in itertools.product(symbols, repeat=2):
        after = [(alone[word] + 1) / size * 10 ** gain(state, word) for word in symbols]
        assert abs(sum(after) - 1) < 1e-9


def test_digests_are_of_ids_and_text(spark, data_root):
    rows = bpe.token_digests(spark, os.path.join(data_root, "sf0.001")).limit(5).collect()
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()}
    assert all(r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest() for r in rows)
