"""A quality classifier for documents: a factorisation machine learned from labelled ones.

The inputs of a score are a text's hashed words, statistics of its structure
and its recorded length, each statistic as the bin of the training sample that
it falls into.  Besides a weight, every input has a short vector, and the dot
product of two vectors is the weight of that pair of inputs.  All pairs are
summed in linear time: half of (sum of vectors) squared less the sum of squares.

Labels, language, source and id are never inputs.  Null and empty texts get a
score like any other.  Without labelled documents of both kinds, every score is
the labelled share (one half without labels).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Labelled documents to learn from, at most; taken by a hash of their ids.
SAMPLE = 8_000
#: Documents that score less are rejected.
THRESHOLD = 0.3
WORD_BUCKETS = 1 << 14
BINS = 12
FACTORS = 6
EPOCHS = 4

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:?'\""
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _STOPS)
N_STATISTICS = 11


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def features(text: str | None, n_chars: int | None) -> tuple[list[float], list[int], list[float]]:
    """Structure statistics and recorded length; word buckets and their values (of norm 1)."""
    letters = (text or "").encode("utf-8", "replace")
    size, words = len(letters), letters.split()
    counts = Counter(words)
    lines = letters.splitlines()
    without = lambda some: size - len(letters.translate(None, some))
    statistics = [
        float(len(words)),
        _share(size, len(words)),
        _share(without(_UPPER), size),
        _share(without(_DIGITS), size),
        _share(without(_STOPS), size),
        _share(without(_SYMBOLS), size),
        _share(len(counts), len(words)),
        _share(max(counts.values(), default=0), len(words)),
        _share(sum(map(eq, words, words[1:])), len(words)),
        _share(len(set(lines)), len(lines)),
        -1.0 if n_chars is None else float(n_chars),
    ]
    buckets: Counter[int] = Counter()
    for word, n in counts.items():
        buckets[crc32(word) % WORD_BUCKETS] += n
    values = np.log1p(np.fromiter(buckets.values(), float, len(buckets)))
    norm = float(np.sqrt(values @ values)) or 1.0
    return statistics, list(buckets), (values / norm).tolist()


@dataclass
class FactorisationMachine:
    """Weights and vectors of the inputs: word buckets first, then each statistic's bins."""

    edges: np.ndarray  # of each statistic's bins
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def inputs(self, statistics, buckets, values) -> tuple[np.ndarray, np.ndarray]:
        bins = (self.edges < np.array(statistics)[:, None]).sum(axis=1)
        places = WORD_BUCKETS + np.arange(len(statistics)) * (BINS + 1) + bins
        return (
            np.concatenate([np.array(buckets, dtype=np.int64), places]),
            np.concatenate([np.array(values, dtype=float), np.ones(len(places))]),
        )

    def margin(self, at: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The log-odds of an input, with the scaled vectors and their sum."""
        scaled = self.vectors[at] * x[:, None]
        total = scaled.sum(axis=0)
        pairs = 0.5 * (total @ total - np.einsum("ij,ij->", scaled, scaled))
        return self.bias + self.weights[at] @ x + pairs, scaled, total

    def score(self, statistics, buckets, values) -> float:
        margin = self.margin(*self.inputs(statistics, buckets, values))[0]
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(rows: list[tuple], labels: list[int], rate: float = 0.1, decay: float = 1e-4):
    """Learn from features and 0/1 labels, by stochastic gradients with a rate for each input."""
    positive = sum(labels)
    prior = (positive + 1) / (len(labels) + 2)
    n_inputs = WORD_BUCKETS + N_STATISTICS * (BINS + 1)
    random = np.random.default_rng(0)
    table = np.array([r[0] for r in rows]).reshape(-1, N_STATISTICS)
    cuts = np.linspace(0, 1, BINS + 2)[1:-1]
    edges = np.quantile(table, cuts, axis=0).T if rows else np.zeros((N_STATISTICS, BINS))
    model = FactorisationMachine(
        edges, float(np.log(prior / (1 - prior))), np.zeros(n_inputs), np.zeros((n_inputs, FACTORS))
    )
    if not 0 < positive < len(labels):
        return model
    model.vectors = random.normal(0, 0.02, (n_inputs, FACTORS))
    seen_w, seen_v = np.full(n_inputs, 1e-2), np.full((n_inputs, FACTORS), 1e-2)
    examples = [model.inputs(*r) for r in rows]
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            at, x = examples[i]
            margin, scaled, total = model.margin(at, x)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            slope_w = error * x + decay * model.weights[at]
            slope_v = error * x[:, None] * (total - scaled) + decay * model.vectors[at]
            seen_w[at] += slope_w**2
            seen_v[at] += slope_v**2
            model.weights[at] -= rate * slope_w / np.sqrt(seen_w[at])
            model.vectors[at] -= rate * slope_v / np.sqrt(seen_v[at])
    return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit a model to at most ``sample`` of the documents that ``labels`` marks as 0 or 1.

    ``labels`` has doc_id and quality.  Where a document has several labels,
    the largest counts, and of several rows with one id that with the smallest
    inputs, so at most ``sample`` rows reach the driver.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    @F.arrow_udf("struct<statistics: array<double>, buckets: array<int>, values: array<double>>")
    def extract(texts: pa.Array, n_chars: pa.Array) -> pa.Array:
        names = ("statistics", "buckets", "values")
        return pa.array(
            [
                dict(zip(names, features(t.as_py(), n.as_py())))
                for t, n in zip(texts, n_chars)
            ],
            pa.struct(
                [
                    ("statistics", pa.list_(pa.float64())),
                    ("buckets", pa.list_(pa.int32())),
                    ("values", pa.list_(pa.float64())),
                ]
            ),
        )

    # At most ``sample`` ids and labels are broadcast.
    found = (
        docs.select("doc_id", "text", "n_chars")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", extract("text", "n_chars").alias("x"))
        .groupBy("doc_id", "quality")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("doc_id")
    )
    rows = [
        (x["statistics"].as_py(), x["buckets"].values.to_numpy(), x["values"].values.to_numpy())
        for x in found["x"]
    ]
    return fit(rows, found["quality"].to_pylist())


def quality_score(model, text: Column | str, n_chars: Column | str) -> Column:
    """The score of each text, from 0 to 1, under a broadcast model."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            [
                model.value.score(*features(t.as_py(), n.as_py()))
                for t, n in zip(texts, lengths)
            ],
            pa.float64(),
        )

    return score(text, n_chars)


def score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """A column with the quality score of ``docs``, learned from those that ``labels`` marks."""
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))
    return quality_score(model, docs["text"], docs["n_chars"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out to judge the scores."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        score_quality(docs, labels.where(~held_out)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
