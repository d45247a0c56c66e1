"""Quality rules with a ledger: every rule is judged once, policies choose among them later.

The ledger holds a document's measurements and one bit for each rule that it
fails.  A policy is a set of rules, so a bit mask, and applying one, comparing
versions or finding what a single rule costs reads the ledger, never a text.

Null and empty texts have no words and all measurements 0.  Repeated rows and
null ids are judged like any other, and an empty table gives an empty ledger.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Words in a window that counts as repeated if the text has it twice.
WINDOW = 5

_BLANK = b" \t\n\r\x0b\x0c"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))

MEASUREMENTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_shouts",
    "n_echoes",
]

#: What fails a text, in the order of the ledger's bits.  Add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "shouts": "10 * n_shouts > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "echoes": "5 * n_echoes > n_words",
}

#: The rules of each version of the policy.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2": [*RULES],
}


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    single = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = single
    for size in range(1, WINDOW):
        windows = _pairs(windows[:-1], single[size:])
    often = (np.bincount(windows) > 1)[windows]
    covered = np.zeros(len(words), bool)
    for place in range(WINDOW):
        covered[place : place + len(often)] |= often
    return int(covered.sum())


def measurements(text: bytes) -> list[int]:
    """The text's :data:`MEASUREMENTS`, in their order."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda some: len(text) - len(text.translate(None, some))
    return [
        len(words),
        len(text.translate(None, _BLANK + _CONTINUED)),
        count(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        count(_CAPITALS),
        text.count(b"!!"),
        sum(map(eq, words, words[1:])),
    ]


def measure(text: Column | str) -> Column:
    """A struct with the :data:`MEASUREMENTS` of each text."""

    @F.arrow_udf(f"struct<{', '.join(f'{m}: long' for m in MEASUREMENTS)}>")
    def measured(texts: pa.Array) -> pa.Array:
        found = [measurements(t.as_py() or b"") for t in texts.cast(pa.binary())]
        table = np.array(found, np.int64).reshape(-1, len(MEASUREMENTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=MEASUREMENTS)

    return measured(text)


def bits(rules: list[str]) -> int:
    """The mask of some rules."""
    return sum(1 << [*RULES].index(rule) for rule in rules)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements, and failed with a bit for each failed rule."""
    measured = docs.select("doc_id", measure("text").alias("measured")).select("doc_id", "measured.*")
    failed = sum(
        (F.when(F.expr(condition), F.lit(1 << i)).otherwise(0).cast("long") for i, condition in enumerate(RULES.values())),
        F.lit(0).cast("long"),
    )
    return measured.withColumn("failed", failed)


def fails(policy: str) -> Column:
    """Whether a row of the ledger fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, documents it fails, and those that it alone fails.

    Without the rule, the policy would keep the latter.
    """
    hits = F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy])))
    sets = ledger.groupBy(hits.alias("hits")).agg(F.count("*").alias("documents"))  # one row for each set of rules
    rules = ledger.sparkSession.createDataFrame([(r, bits([r])) for r in POLICIES[policy]], "rule string, bit long")
    hit = F.col("hits").bitwiseAND(F.col("bit")) != 0
    total = lambda some: F.coalesce(F.sum(F.when(some, F.col("documents"))), F.lit(0))
    return (
        rules.join(sets, hit, "left")
        .groupBy("rule")
        .agg(total(hit).alias("failed"), total(F.col("hits") == F.col("bit")).alias("failed_alone"))
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the current policy keeps it."""
    ledger = quality_ledger(read_table(spark, root, "documents"))
    return ledger.select("*", fails("base").alias("base_failed"), (~fails("2")).alias("kept"))
