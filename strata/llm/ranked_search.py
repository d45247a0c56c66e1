"""Ranked search for the documents that fit each of a set of questions best.

Documents are indexed in blocks.  A block has a Bloom filter for each document,
stored by bit: one row per filter position, with a bit for every document.  A
term's rows, combined, tell which documents may hold it, never missing one.
Filters also hold how often a term occurs, in steps, each step as a slice of its
own.  Slices weighted by the terms' weights give an upper bound for every
document's score.  Documents whose bound is below the score of ten others
can't be among the ten best; all others are scored exactly from their text.

Texts that are null or have no terms match nothing.  Rows are documents of their
own even if they repeat or share an id, and questions likewise.  An empty table
of documents or questions gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.totals import combine
from strata.session import run_dir
from strata.sources.tables import read_table

BEST = 10
#: Bits of a filter for each entry, at least, and how many of them an entry sets.
BITS, SET = 16, 10
#: Steps of a term's frequency: the lowest and highest count of each (None: any).
STEPS = [(1, 1), (2, 2), (3, 4), (5, 8), (9, None)]
#: Documents in a block, at most, and bits in one.
BLOCK, BLOCK_BITS = 2048, 1 << 26
#: Characters of questions that are searched for at once.
QUESTIONS = 4_000_000

#: Letters and digits of ASCII, A-Z in lower case, and all bytes beyond it; others part terms.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or b"").translate(_TERMS).split()


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (t.as_py() for t in column.cast(pa.binary()))


@dataclass
class Corpus:
    """What scores depend on: documents with terms, all their terms, and documents with each term."""

    documents: int
    length: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def damping(self, n_terms):
        """What long documents need more occurrences for; a number or an array of them."""
        return 25 + 75 * n_terms * self.documents // self.length


def gain(times, damping):
    """What a term adds for its occurrences, per unit of weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def corpus_statistics(docs: DataFrame, vocabulary: set[bytes]) -> Corpus:
    """Counts over all documents, for the terms of ``vocabulary`` only."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def measure(batch: pa.RecordBatch) -> Counter:
        found: Counter = Counter()
        for text in _texts(batch.column(0)):
            if own := terms(text):
                found.update(wanted.value.intersection(own))
                found["documents"] += 1
                found["length"] += len(own)
        return found

    found = combine(docs.select("text"), measure, lambda a, b: a + b, Counter())
    return Corpus(found.pop("documents", 0), found.pop("length", 0), dict(found))


def at_step(hashes: np.ndarray, step: int) -> np.ndarray:
    """Hashes of terms that occur often enough for a step, from those of the terms."""
    return (hashes ^ np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)


def places(hashes: np.ndarray, width: int) -> np.ndarray:
    """The bits that each entry sets in a filter of ``width`` bits, a row for each."""
    start, stride = hashes >> np.uint64(32), (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    found = start[:, None] + stride[:, None] * np.arange(SET, dtype=np.uint64)
    return (found % np.uint64(width)).astype(np.int64)


def hash_terms(found: list[bytes]) -> np.ndarray:
    words = np.empty(len(found), object)
    words[:] = found
    return pd.util.hash_array(words, categorize=False)


def _blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    """The documents of a batch in blocks whose filters have one width."""
    counts = [Counter(terms(text)) for text in _texts(batch.column("text"))]
    lengths = np.fromiter((c.total() for c in counts), np.int64, len(counts))
    hashes = hash_terms([term for c in counts for term in c])
    times = np.fromiter((n for c in counts for n in c.values()), np.int64, len(hashes))
    document = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    often = [times >= least for least, _ in STEPS]
    entries = np.concatenate([at_step(hashes[own], step) for step, own in enumerate(often)])
    owner = np.concatenate([document[own] for own in often])
    needed = np.maximum(np.bincount(owner, minlength=len(counts)), 4) * BITS
    widths = np.where(lengths > 0, 2 ** np.ceil(np.log2(needed)).astype(np.int64), 0)
    for width in np.unique(widths[widths > 0]).tolist():
        alike = np.flatnonzero(widths == width)
        most = max(8, BLOCK_BITS // width)
        for members in (alike[i : i + most] for i in range(0, len(alike), most)):
            column = np.full(len(counts), -1)
            column[members] = np.arange(len(members))
            own = column[owner] >= 0
            bits = np.zeros((width, len(members)), bool)
            bits[places(entries[own], width), column[owner[own]][:, None]] = True
            yield {
                "doc_ids": batch.column("doc_id").take(pa.array(members)),
                "lengths": lengths[members],
                "width": width,
                "bits": np.packbits(bits, axis=1).tobytes(),
            }


def build_index(docs: DataFrame) -> DataFrame:
    """Blocks of documents with their lengths and filters, for any questions."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                for block in _blocks(batch.slice(start, BLOCK)):
                    ends = pa.array([0, len(block["lengths"])], pa.int32())
                    lists = [pa.ListArray.from_arrays(ends, pa.array(block[c])) for c in ("doc_ids", "lengths")]
                    rest = [pa.array([block["width"]], pa.int64()), pa.array([block["bits"]], pa.binary())]
                    yield pa.RecordBatch.from_arrays([*lists, *rest], names=[*block])

    schema = f"doc_ids array<{id_type}>, lengths array<long>, width long, bits binary"
    return docs.select("doc_id", "text").mapInArrow(index, schema)


class Questions:
    """Questions as weighted terms."""

    def __init__(self, counts: list[Counter], corpus: Corpus):
        self.corpus = corpus
        self.counts = counts
        vocabulary = sorted(set().union(*counts) & corpus.holding.keys())
        number = {term: i for i, term in enumerate(vocabulary)}
        self.weights = {term: corpus.weight(term) for term in vocabulary}
        self.hashes = hash_terms(vocabulary)
        self.terms = [np.array([number[t] for t in c if t in number], np.int64) for c in counts]
        self.factors = [
            np.array([self.weights[t] * n for t, n in c.items() if t in number], np.float32) for c in counts
        ]

    def bounds(self, lengths: np.ndarray, width: int, bits: bytes) -> np.ndarray:
        """No less than the score of each question (rows) for each document of a block."""
        rows = np.frombuffer(bits, np.uint8).reshape(width, -1)
        damping = self.corpus.damping(lengths)
        upper = np.zeros((len(self.counts), len(lengths)))
        before = 0
        for step, (_, most) in enumerate(STEPS):
            after = gain(most, damping) if most else 1_000_000
            where = places(at_step(self.hashes, step), width)
            held = reduce(np.bitwise_and, (rows[where[:, i]] for i in range(SET)))
            some = held.any(axis=1)
            for i, (own, factors) in enumerate(zip(self.terms, self.factors)):
                if (here := some[own]).any():
                    found = np.unpackbits(held[own[here]], axis=1, count=len(lengths))
                    upper[i] += (factors[here] @ found.astype(np.float32)) * (after - before)
            before = after
        return upper * 1.00001  # more than single precision loses

    def score(self, found: Counter, question: int) -> int:
        """The exact score of a question for a document with these terms."""
        damping = self.corpus.damping(found.total())
        return sum(
            n * self.weights[term] * gain(found[term], damping)
            for term, n in self.counts[question].items()
            if term in found
        )


def _index_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, tuple]]:
    for i in range(len(batch)):
        ids, lengths, width, bits = (batch.column(c)[i] for c in ("doc_ids", "lengths", "width", "bits"))
        yield ids.values, (lengths.values.to_numpy(), width.as_py(), bits.as_py())


def _highest(*tables: tuple | None) -> tuple | None:
    """Of some tables of bounds and ids, the highest bounds of each question."""
    some = [table for table in tables if table]
    if not some:
        return None
    bounds, ids = (np.concatenate(parts, axis=1) for parts in zip(*some))
    first = np.argsort(-bounds, axis=1, kind="stable")[:, :BEST]
    return np.take_along_axis(bounds, first, axis=1), np.take_along_axis(ids, first, axis=1)


def _scores(docs: DataFrame, candidates: DataFrame, questions) -> DataFrame:
    """question, doc_id and exact score, for the documents and questions of ``candidates``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for row, (text, wanted) in enumerate(zip(_texts(batch.column("text")), batch.column("questions"))):
                counts = Counter(terms(text))
                found += ((q, row, questions.value.score(counts, q)) for q in wanted.as_py()) if counts else ()
            table = np.array(found, np.int64).reshape(-1, 3)
            ids = batch.column("doc_id").take(pa.array(table[:, 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(table[:, 0]), ids, pa.array(table[:, 2])], names=["question", "doc_id", "score"]
            )

    chosen = docs.alias("d").join(candidates.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return (
        chosen.select("d.doc_id", "d.text", "c.questions")
        .mapInArrow(score, f"question long, doc_id {id_type}, score long")
        .where("score > 0")
    )


def _ranked(scores: DataFrame) -> DataFrame:
    order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _search_some(docs: DataFrame, index: DataFrame, items: list[tuple]) -> DataFrame:
    """question (its place in ``items``), rank, doc_id and score."""
    spark = docs.sparkSession
    counts = [Counter(terms((text or "").encode())) for _, text in items]
    corpus = corpus_statistics(docs, set().union(*counts))
    questions = spark.sparkContext.broadcast(Questions(counts, corpus))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    candidates_schema = f"doc_id {id_type}, questions array<long>"

    # The ten highest bounds of each question lead to a score that ten documents reach.
    def highest(batch: pa.RecordBatch) -> tuple | None:
        found = None
        for ids, block in _index_blocks(batch):
            bounds = questions.value.bounds(*block)
            names = np.empty((len(bounds), len(ids)), object)
            names[:] = ids.to_pylist()
            found = _highest(found, (bounds, names))
        return found

    first = combine(index, highest, _highest, None)
    if first is None:
        return spark.createDataFrame([], f"question long, doc_id {id_type}, score long, rank int")
    seeds: dict = {}
    for question, (bounds, ids) in enumerate(zip(*first)):
        for doc_id in ids[bounds > 0]:
            seeds.setdefault(doc_id, set()).add(question)
    rows = [(doc_id, sorted(own)) for doc_id, own in seeds.items()]
    # At most ten documents for each question.
    seeded = _ranked(_scores(docs, F.broadcast(spark.createDataFrame(rows, candidates_schema)), questions))
    reached = np.ones(len(items))
    for row in seeded.where(F.col("rank") == BEST).collect():
        reached[row.question] = row.score

    def remaining(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _index_blocks(batch):
                possible = questions.value.bounds(*block) >= reached[:, None]
                some = np.flatnonzero(possible.any(axis=0))
                lists = [np.flatnonzero(possible[:, d]) for d in some]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(some)), pa.array(lists, pa.list_(pa.int64()))], names=["doc_id", "questions"]
                )

    candidates = (
        index.mapInArrow(remaining, candidates_schema)
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("questions"))).alias("questions"))
    )
    return _ranked(_scores(docs, candidates, questions))


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best documents for each question: item_id, rank from 1, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Documents with a
    score of 0 are left out, and equal scores are ranked by id.  Questions are
    taken in groups of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    path = f"{run_dir(spark, 'search')}/index"
    build_index(docs).write.parquet(path)
    index = spark.read.parquet(path)
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = math.ceil(characters / QUESTIONS) or 1
    item_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        rows = [tuple(r) for r in own.select("item_id", "text").collect()]
        if rows:
            names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"question long, item_id {item_type}")
            found.append(_search_some(docs, index, rows).join(F.broadcast(names), "question"))
    if not found:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
