"""Finding test questions and answers of benchmarks in documents.

Texts are normalised to lower-case words.  Every run of ten consecutive words
of a benchmark item (or the whole item, if it is shorter) is a window; one
Aho-Corasick automaton holds all windows and passes over each text once.  Words
inside a found window are hit, and hits are mapped back to offsets in the
original text.

Null and empty texts have no words and no hits.  An item without words finds
nothing; an item without an id marks words but isn't named.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Words in a window.
WINDOW = 10
#: A benchmark may have this many bytes of text, so that its automaton fits each worker.
MOST_BYTES = 32 << 20

# Upper case to lower case, and white space for every ASCII character that
# isn't a letter or digit.  UTF-8 has no ASCII bytes inside other characters.
_NORMAL = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: bytes) -> list[bytes]:
    """The lower-case words of a text in UTF-8."""
    return text.translate(_NORMAL).split()


class BenchmarkScanner:
    """An automaton over the windows of benchmark items with ``fewest`` words or more."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW, fewest: int = 1):
        self.items, self.window, self.fewest = items, window, fewest
        owners: dict[str, tuple[int, set[str]]] = {}
        for item, text in items:
            words = normal_words(text.encode("utf-8", "replace"))
            for at in range(max(1, len(words) - window + 1) if len(words) >= fewest else 0):
                own = words[at : at + window]
                key = self._key(own)
                owners.setdefault(key, (len(own), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for key, found in owners.items():
            self.automaton.add_word(key, found)
        if owners:
            self.automaton.make_automaton()

    def __reduce__(self):
        return BenchmarkScanner, (self.items, self.window, self.fewest)

    @staticmethod
    def _key(words: list[bytes]) -> str:
        # One character for each byte: as exact as the text, and compact.
        return (b" " + b" ".join(words) + b" ").decode("latin-1")

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """The number of words, the runs of hit words [first, end), and the items found."""
        words = normal_words(text)
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if not words or not len(self.automaton):
            return len(words), runs, []
        normal = self._key(words)
        # An occurrence ends with the space after its last word.
        spaces, at = 0, 0
        for end, (length, owners) in self.automaton.iter(normal):
            spaces += normal.count(" ", at, end)
            at = end
            if runs and spaces - length <= runs[-1][1]:
                runs[-1] = (min(runs[-1][0], spaces - length), spaces)
                while len(runs) > 1 and runs[-1][0] <= runs[-2][1]:
                    runs[-2:] = [(min(runs[-2][0], runs[-1][0]), spaces)]
            else:
                runs.append((spaces - length, spaces))
            items |= owners
        return len(words), runs, sorted(items - {None})


def word_offsets(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as offsets [start, end) in the original text."""
    spans = [m.span() for m in _WORD.finditer(text)] if runs else []
    return [(spans[first][0], spans[end - 1][1]) for first, end in runs]


_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def benchmark_hits(scanner, text: Column | str) -> Column:
    """What a broadcast scanner finds in a text column: n_words, n_hit, items and spans."""

    @F.arrow_udf(
        "struct<n_words: bigint, n_hit: bigint, items: array<string>, "
        "spans: array<struct<start: int, end: int>>>"
    )
    def hits(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            text = value.as_py() or b""
            n_words, runs, items = scanner.value.scan(text)
            spans = word_offsets(text.decode("utf-8", "replace"), runs) if runs else []
            found.append(
                {
                    "n_words": n_words,
                    "n_hit": sum(end - first for first, end in runs),
                    "items": items,
                    "spans": [{"start": start, "end": end} for start, end in spans],
                }
            )
        return pa.array(found, _FOUND)

    return hits(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def broadcast_benchmark(benchmark: DataFrame, most_bytes: int = MOST_BYTES, fewest: int = 1):
    """The scanner for a table of (item_id, text), on every executor.

    Test sets don't grow with the corpus; one over ``most_bytes`` is refused
    before it is gathered, and can be scanned for in several parts.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {most_bytes} fit")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset=["text"])
    items = [(item, text) for item, text in rows.distinct().collect()]
    return benchmark.sparkSession.sparkContext.broadcast(BenchmarkScanner(items, fewest=fewest))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (sorted ids) and hit spans."""
    scanner = broadcast_benchmark(benchmark)
    return docs.select("doc_id", benchmark_hits(scanner, docs["text"]).alias("found")).select(
        "doc_id", "found.*"
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain benchmark passages, how many of their words, and of which items."""
    found = find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
