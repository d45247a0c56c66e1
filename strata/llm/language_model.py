"""Scoring texts with a probabilistic suffix tree over words.

A state of the tree is a run of words.  It is kept if the words that follow it
are distributed differently enough from those that follow its shorter state,
which it is smoothed with, and each word of a text is scored by the longest kept
state that ends right before it.  The state without words is the root: a word's
count in the training texts, plus one.  All words that the training texts lack
are one symbol.

Every word and every run that repeats in the training texts takes part, however
rare.  The tree is a table of terms with a row for each run, and a text's score
is the sum over all runs in it: a kept state adds what it leaves to the words
not seen after it, and a word seen after it adds the difference to its own
probability there.  Workers hold the terms of common runs; those of all others
are looked up where runs of the same bucket meet.  A bucket has the runs whose
64-bit hashes, by which they are told apart, begin alike, and there are the more
buckets the more text there is.

Each score comes with a base, that of the root alone.  Null and empty texts
consist of the end of a text.  Without training texts every word is the unseen
one, which has probability 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import WorkTables, changed_settings, freed_shuffles
from strata.sources.tables import read_table

#: The share of all training tokens from which a run is common: of each length, 1 / COMMON at most are.
COMMON = 1e-6
#: Words in a state, at most.
DEPTH = 2
#: A state is kept if it saves this many nats for each word that follows it.
DIVERGENCE = 0.02
#: How many observations the shorter state's distribution counts for.
SMOOTHING = 5.0
#: Bytes of text that a worker reads, and runs that it holds, at a time.
READ, HELD = 1 << 17, 500_000
#: Bytes of text whose runs make up a bucket, about.
BUCKET = 1 << 23
#: Texts are scored in so many turns, so that the disk holds the runs of one turn at a time.
TURNS = 4
#: Bytes in a filter of runs, and places for common ones.
FILTER, PLACES = 1 << 24, 1 << 19
#: Rows, texts or packed ones, that go to or from a worker at a time.
PART = 100
#: Tables of runs are packed: a row has many runs of one bucket, as columns of 64-bit numbers.
PACKED = "kind string, bucket int, data binary"
#: How many columns each kind of packed rows has.
WIDTHS = {
    "words": 2, "runs": 3, "level": 4, "found": 3, "after": 5,
    "term": 4, "common": 4, "terms": 3, "other": 2, "sums": 5,
}

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(65 - PLACES.bit_length())


def extend(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a run from those of its state, which is 0 for the root, and its suffix, a word's own for a word."""
    run = state * _MIX + word
    run ^= run >> np.uint64(32)
    run *= _MIX
    return run ^ run >> np.uint64(29)


_ZERO = np.zeros(1, np.uint64)
#: The token after a text's last word.
_END = extend(_ZERO, _ZERO + 1)[0]
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8) + np.uint64(2)
#: A number for each byte, the same for both cases of A-Z.
_BYTES = extend(extend(_ZERO, _LOWER), _LOWER)
_IS_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
_BASE = 0xD6E8FEB86659FD93


def _powers(base: int) -> np.ndarray:
    """The powers of an odd number from 0 to READ, modulo 2 ** 64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(READ, base, np.uint64)))


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word of a text, a polynomial of its bytes.

    It is the difference of two running sums over all bytes, so words can have
    any length.
    """
    hashes, total = np.zeros(len(starts), np.uint64), _ZERO
    parts = range(0, len(data), READ)
    for at in parts:
        part = data[at : at + READ]
        terms = _BYTES[part] * _UP[: len(part)] * np.uint64(pow(_BASE, at, 1 << 64))
        sums = np.append(total, terms).cumsum(dtype=np.uint64)
        first, last = np.searchsorted(starts, [at, at + len(part)])
        hashes[first:last] -= sums[starts[first:last] - at]
        first, last = np.searchsorted(ends, [at, at + len(part)], "right")
        hashes[first:last] += sums[ends[first:last] - at]
        total = sums[-1:]
    # A word's hash doesn't depend on where it starts.
    back = np.array([pow(_BASE, -at, 1 << 64) for at in parts], np.uint64)
    return hashes * _DOWN[starts % READ] * back[starts // READ]


def read_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of some texts, after the end before them, and where each text ends."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets, data = texts.buffers()[1:]
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ, "right")) - 1)
        own, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        outside = np.concatenate([[True], _IS_SPACE[own], [True]])
        edge = np.zeros(len(own) + 1, bool)
        edge[edges] = True
        starts = np.flatnonzero(~outside[1:-1] & (outside[:-2] | edge[:-1]))
        ends = np.flatnonzero(~outside[1:-1] & (outside[2:] | edge[1:])) + 1
        text_ends = np.searchsorted(starts, edges[1:]) + np.arange(1, last - first + 1)
        tokens = np.full(len(starts) + last - first + 1, _END)
        is_word = np.ones(len(tokens), bool)
        is_word[0] = is_word[text_ends] = False
        tokens[is_word] = hash_words(own, starts, ends)
        yield tokens, text_ends
        first = last


def runs_of(tokens: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length, where the runs within texts end, their states, suffixes and hashes.

    A run's suffix is the run without its first word.
    """
    ends, states, shorter = np.arange(len(tokens)), np.zeros(len(tokens), np.uint64), tokens
    for length in range(1, longest + 1):
        suffixes = shorter[ends]
        runs = extend(states, suffixes)
        first = int(length == 1)  # the first token belongs to the text before
        yield ends[first:], states[first:], suffixes[first:], runs[first:]
        shorter = np.zeros(len(tokens), np.uint64)
        shorter[ends] = runs
        more = ends < len(tokens) - 1
        if length > 1:
            more &= tokens[ends] != _END
        ends, states = ends[more] + 1, runs[more]


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as both Spark and its Python workers hold whole ones."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART):
            yield batch.slice(at, PART)


def deal(kind: str, bits: int, key: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows of 64-bit numbers, packed by bucket, which is the first bits of their key."""
    buckets = (key >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order].astype(np.int32)
    table = np.stack([x.view(np.uint64)[order] for x in columns])
    edges = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
    data = [table[:, start:end].tobytes() for start, end in zip(edges, edges[1:])]
    return _packed(kind, buckets[edges[:-1]], data)


def _packed(kind: str, buckets, data: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array([kind] * len(data), pa.string()), pa.array(buckets, pa.int32()), pa.array(data, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["kind", "bucket", "data"])


def unpack(rows: pa.Table, kind: str) -> np.ndarray:
    """The columns of all packed rows of a kind."""
    found = rows.filter(pc.equal(rows["kind"], kind))["data"]
    parts = [np.frombuffer(x.as_buffer(), np.uint64).reshape(WIDTHS[kind], -1) for x in found]
    return np.concatenate([*parts, np.zeros((WIDTHS[kind], 0), np.uint64)], axis=1)


def by_bucket(rows: DataFrame, use: Callable[..., Iterator[pa.RecordBatch]], schema: str = PACKED) -> DataFrame:
    """What a function makes of the packed rows of each bucket."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_parts(use(pa.Table.from_batches([*batches])))

    return rows.groupBy("bucket").applyInArrow(used, schema)


def groups_of(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts some keys, and where each key begins in it."""
    # Numbers sort much faster than their places, so these take the keys' last bits.
    low = np.uint64(len(key).bit_length())
    order = np.sort(key >> low << low | np.arange(len(key), dtype=np.uint64)) & ~(~np.uint64(0) << low)
    found = key[order]
    if (found[1:] < found[:-1]).any():  # keys that differ in their last bits only
        order = order[np.argsort(found, kind="stable")]
        found = key[order]
    return order, np.flatnonzero(np.diff(found, prepend=~found[:1]))


def _summed(columns: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(columns, first, axis=-1) if len(first) else columns[..., :0]


class RunFilter:
    """Tells most runs that a table lacks, and none that it has.

    Its size is fixed: the more runs the table has, the fewer others are told.
    Each bucket of runs makes its own part.
    """

    def __init__(self, parts: pa.Table, bits: int):
        self.bits = np.zeros((1 << bits, FILTER >> bits), np.uint8)
        for bucket, data in zip(parts["bucket"].to_pylist(), parts["data"]):
            self.bits[bucket] = np.frombuffer(data.as_buffer(), np.uint8)
        self.bits = self.bits.ravel()

    @staticmethod
    def part(bucket: int, runs: np.ndarray, bits: int) -> pa.RecordBatch:
        has = np.zeros(8 * FILTER >> bits, bool)
        has[_place(runs) & np.uint64(len(has) - 1)] = True
        return _packed("filter", [bucket], [np.packbits(has, bitorder="little").tobytes()])

    def may_have(self, runs: np.ndarray) -> np.ndarray:
        at = _place(runs)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _place(runs: np.ndarray) -> np.ndarray:
    return runs >> np.uint64(65 - (8 * FILTER).bit_length())


def count_runs(docs: DataFrame, lengths: range, bits: int, repeated=None) -> DataFrame:
    """How often runs of some lengths occur, words as ``level`` and all others that repeat as ``found``.

    With a broadcast filter of the repeated runs one word shorter, runs that
    can't repeat are left out.  Runs that occur once tell nothing about the next time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {length: [] for length in lengths}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            for length, parts in held.items():
                if parts:
                    states, suffixes, runs = np.concatenate(parts, axis=1)
                    parts.clear()
                    order, first = groups_of(runs)
                    n, first = np.diff(first, append=len(runs)), order[first]
                    if length == 1:
                        yield deal("words", bits, runs[first], runs[first], n)
                    else:
                        yield deal("runs", bits, runs[first], states[first], suffixes[first], n)

        for batch in batches:
            for tokens, _ in read_tokens(batch.column(0)):
                for length, (_, *found) in enumerate(runs_of(tokens, lengths[-1]), 1):
                    if length in held:
                        found = np.stack(found)
                        if repeated is not None:
                            found = found[:, repeated.value.may_have(found[0]) & repeated.value.may_have(found[1])]
                        held[length].append(found)
                        size += found.shape[1]
                if size > HELD:
                    yield from flush()
                    size = 0
        yield from flush()

    def add_up(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        runs, n = unpack(rows, "words")
        order, first = groups_of(runs)
        runs, n = runs[order[first]], _summed(n[order], first)
        if len(runs):
            yield deal("level", bits, runs, runs, n, n, np.zeros(len(runs)))
            yield _packed("size", [0], [np.array([n.sum(), len(n)], np.uint64).tobytes()])
        states, suffixes, n = unpack(rows, "runs")
        runs = extend(states, suffixes)
        order, first = groups_of(runs)
        n, first = _summed(n[order], first), order[first]
        n, first = n[n > 1], first[n > 1]
        yield deal("found", bits, suffixes[first], states[first], suffixes[first], n)
        yield RunFilter.part(rows["bucket"][0].as_py(), runs[first], bits)

    return by_bucket(docs.select("text").mapInArrow(lambda texts: in_parts(count(texts)), PACKED), add_up)


def longer_states(found: DataFrame, shorter: DataFrame, length: int, size: int, bits: int) -> DataFrame:
    """The terms of repeated runs of a length, and of the kept ones among their states.

    ``shorter`` has the runs one word shorter: how often they and their last
    words occur, and their gain (the log10 probability of the last word after the
    run's state, less that of the word alone).  Unless these runs are the longest,
    they are returned likewise, as ``level``.  Pairs bring the words' own terms.
    """

    def look_up_suffixes(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        states, suffixes, n = unpack(rows, "found")
        level = unpack(rows, "level")
        level = level[:, np.argsort(level[0])]
        _, _, words, gain = level[:, np.searchsorted(level[0], suffixes)]
        yield deal("after", bits, states, states, extend(states, suffixes), n, words, gain)

    def choose(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        states, runs, n, words, shorter = unpack(rows, "after")
        order, first = groups_of(states)
        states, runs, n, words, shorter = (x[order] for x in (states, runs, n, words, shorter.view(float)))
        level = unpack(rows, "level")[:2]
        level = level[:, np.argsort(level[0])]
        if length == 2:
            yield deal("term", bits, level[0], *level, np.log10(level[1] + 1.0), np.zeros(level.shape[1]))
        totals = level[1, np.searchsorted(level[0], states[first])]
        of = np.repeat(np.arange(len(first)), np.diff(first, append=len(states)))

        others, all_of = (totals - _summed(n, first)).astype(float), totals + SMOOTHING
        rest = (others + SMOOTHING) / all_of
        alone = (words + 1.0) / size
        before = alone * 10**shorter
        found = n / all_of[of] + rest[of] * before
        saved = _summed(n * np.log(found / before), first) + others * np.log(rest)
        kept, left = saved >= DIVERGENCE * totals, np.log10(rest)
        gain = np.where(kept[of], np.log10(found / alone), shorter)
        more = np.where(kept[of], gain - shorter - left[of], 0.0)
        some = more != 0
        yield deal("term", bits, runs[some], runs[some], n[some], np.zeros(some.sum()), more[some])
        states = states[first][kept]
        yield deal("term", bits, states, states, totals[kept], np.zeros(kept.sum()), left[kept])
        if length <= DEPTH:
            yield deal("level", bits, runs, runs, n, words, gain)

    return by_bucket(by_bucket(found.union(shorter), look_up_suffixes).union(shorter), choose)


def grow_tree(training: DataFrame, tables: WorkTables, bits: int) -> tuple[DataFrame, int, int]:
    """The terms of the training texts' suffix tree, and their tokens, all and distinct.

    Terms are a run, how often it occurs, base (a word's log10 count, plus one)
    and gain.  A run can have two: as a run and as a state.
    """
    of_kind = lambda table, kind: table.where(F.col("kind") == kind)
    counts = tables.write(count_runs(training, range(1, 3), bits), "2/counts")
    sizes = [np.frombuffer(x, np.uint64) for (x,) in of_kind(counts, "size").select("data").collect()]
    total, distinct = map(int, sum(sizes, np.zeros(2, np.uint64)))
    terms, level = [], of_kind(counts, "level")
    for length in range(2, DEPTH + 2):
        if length > 2:
            counts = tables.write(count_runs(training, range(length, length + 1), bits, repeated), f"{length}/counts")
            repeated.destroy()
        found = longer_states(of_kind(counts, "found"), level, length, total + distinct + 1, bits)
        found = tables.write(found, f"{length}/states")
        if length <= DEPTH:
            repeated = RunFilter(of_kind(counts, "filter").toArrow(), bits)
            repeated = training.sparkSession.sparkContext.broadcast(repeated)
        tables.drop(f"{length}/counts")
        terms.append(of_kind(found, "term"))
        level = of_kind(found, "level")
    return reduce(DataFrame.union, terms), total, distinct


def merge_terms(terms: DataFrame, common: float, bits: int) -> DataFrame:
    """One term for each run, with a filter of them; those of runs that occur so often also as ``common``."""

    def merge(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        runs, n, *sums = unpack(rows, "term")
        order, first = groups_of(runs)
        sums = _summed(np.stack(sums).view(float)[:, order], first)
        runs, n = runs[order[first]], n[order[first]]
        often = n >= common
        yield deal("terms", bits, runs, runs, *sums)
        yield deal("common", bits, runs[often], runs[often], n[often], *sums[:, often])
        yield RunFilter.part(rows["bucket"][0].as_py(), runs, bits)

    return by_bucket(terms, merge)


class CommonTerms:
    """The terms of common runs, and a filter of all that have any.

    Each run has one place.  Of runs that share it, the most common one gets it.
    """

    def __init__(self, merged: DataFrame, bits: int):
        found = merged.where("kind in ('common', 'filter')").toArrow()
        common = unpack(found, "common")
        runs, _, *terms = common[:, np.argsort(common[1], kind="stable")]
        at = runs >> _PLACE
        self.runs = np.zeros(PLACES, np.uint64)
        self.runs[at] = runs
        own = self.runs[at] == runs
        self.terms = np.zeros((2, PLACES))
        self.terms[:, at[own]] = np.stack(terms).view(float)[:, own]
        self.all = RunFilter(found.filter(pc.equal(found["kind"], "filter")), bits)

    def add_up(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Of some texts each: tokens and sums of terms; and of other runs, the text's number and the run."""
        for tokens, text_ends in read_tokens(texts):
            n_tokens = np.diff(text_ends, prepend=0)
            of = np.repeat(np.arange(len(text_ends)), n_tokens)
            sums, rest = np.zeros((4, len(text_ends))), []
            sums[0] = n_tokens
            for ends, _, _, runs in runs_of(tokens, DEPTH + 1):
                at, texts_of = runs >> _PLACE, of[ends - 1]
                common = self.runs[at] == runs
                base, gain = (x[at[common]] for x in self.terms)
                for i, x in enumerate((base > 0, base, gain), 1):
                    sums[i] += np.bincount(texts_of[common], x, len(text_ends))
                other = np.flatnonzero(~common)
                other = other[self.all.may_have(runs[other])]
                rest.append((texts_of[other], runs[other]))
            yield sums, *map(np.concatenate, zip(*rest))


def add_up_terms(docs: DataFrame, model, terms: DataFrame, bits: int) -> DataFrame:
    """Of each text, by its row: n_tokens, and the sums of its runs' terms."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, scored, size = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                runs, rows = map(np.concatenate, zip(*held))
                held.clear()
                yield deal("other", bits, runs, runs, rows)
                rows, *sums = np.concatenate(scored, axis=1)
                scored.clear()
                yield deal("sums", bits, extend(_ZERO, rows), rows, *sums)

        for batch in batches:
            rows, first = batch.column(0).to_numpy().view(np.uint64), 0
            for sums, texts, runs in model.value.add_up(batch.column(1)):
                own = rows[first : first + sums.shape[1]]
                first += len(own)
                scored.append(np.stack([own, *sums.view(np.uint64)]))
                held.append((runs, own[texts]))
                size += len(runs)
                if size > HELD:
                    yield from flush()
                    size = 0
        yield from flush()

    def look_up(found: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from found.filter(pc.equal(found["kind"], "sums")).to_batches()
        runs, *terms = unpack(found, "terms")
        others, rows = unpack(found, "other")
        at = np.searchsorted(runs, others)
        at[at == len(runs)] = 0
        has = runs[at] == others if len(runs) else np.zeros(len(others), bool)
        rows, at = rows[has], at[has]
        order, first = groups_of(rows)
        base, gain = (x.view(float)[at[order]] for x in terms)
        sums = _summed(np.stack([np.zeros(len(rows)), base > 0, base, gain]), first)
        rows = rows[order[first]]
        yield deal("sums", bits, extend(_ZERO, rows), rows, *sums)

    def add_up(found: pa.Table) -> Iterator[pa.RecordBatch]:
        rows, *sums = unpack(found, "sums")
        order, first = groups_of(rows)
        n_tokens, known, base, gain = _summed(np.stack(sums).view(float)[:, order], first)
        columns = [rows[order[first]].view(np.int64), n_tokens.astype(int), known.astype(int), base, gain]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["row", "n_tokens", "n_known", "base", "gain"])

    found = docs.select("row", "text").mapInArrow(lambda texts: in_parts(score(texts)), PACKED).union(terms)
    return by_bucket(by_bucket(found, look_up), add_up, "row long, n_tokens long, n_known long, base double, gain double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``docs`` with a model of the texts in ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "language-model")
    size = max(x.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for x in (docs, training))
    bits = (size // BUCKET).bit_length()
    with freed_shuffles(spark), changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": PART}):
        terms, total, distinct = grow_tree(training, tables, bits)
        merged = tables.write(merge_terms(terms, COMMON * total, bits), "terms")
        tables.drop(*[f"{length}/states" for length in range(2, DEPTH + 2)])
        model = spark.sparkContext.broadcast(CommonTerms(merged, bits))

        scored = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        scored = tables.write(scored, "scored")
        sums = []
        for turn in range(TURNS):
            due = scored.where(F.col("row") % TURNS == turn)
            found = add_up_terms(due, model, merged.where("kind = 'terms'"), bits)
            sums.append(tables.write(found, f"others/{turn}"))
        model.destroy()
        tables.drop("terms")
    base = F.col("base") - F.col("n_tokens") * math.log10(total + distinct + 1)
    return scored.select("row", "doc_id").join(reduce(DataFrame.union, sums), "row").select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, by a model of six sevenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False)
    )
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
