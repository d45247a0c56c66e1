"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pre-tokens, and each distinct pre-token is merged once per
worker.  A short pre-token keeps its parts and the merge ranks of adjacent
parts in two contiguous lists: the lowest rank is found by a scan, its boundary
deleted, and the two neighbouring ranks refreshed.  Long pre-tokens, where
repeated scans would be quadratic, take the same merges from a heap.  Ids are
kept as the bytes of 32-bit numbers, so those of a text are joined, not listed.

A null or empty text has no ids; no ids decode to the empty text.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

# The pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pre-tokens up to this many bytes are merged by scanning.
SHORT = 64
#: Distinct short words a worker remembers before it starts forgetting those not met lately.
REMEMBERED = 250_000
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Spaces(Exception):
    """Two white-space characters meet, so a text can't be cut at its single spaces."""


class _Memo(dict):
    """What a function gives for each short argument met lately.

    When it is full, what it holds becomes the older half, from which arguments
    are taken over as they are met again, and the half before is forgotten.
    """

    def __init__(self, function):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= SHORT:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """A vocabulary with its merges, and the ids of the words met so far."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.size = max(vocab.values()) + 1
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks, self.merged = {}, []
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.ranks[vocab[left] * self.size + vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.byte_ranks = [
            [self.ranks.get(a * self.size + b, _NEVER) for b in self.first] for a in self.first
        ]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.special = {token: array("i", [i]).tobytes() for token, i in self.special.items()}
        self.split = regex.compile(PRE_TOKEN).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split
        self.pre_tokens, self.words = _Memo(self._merge), _Memo(self._spaced)

    def __reduce__(self):
        return BytePairs, (self.definition,)

    def _merge(self, pre_token: str) -> bytes:
        letters = pre_token.encode("utf-8", "replace")
        return array("i", self._scan(letters) if len(letters) <= SHORT else self._heap(letters)).tobytes()

    def _spaced(self, word: str) -> bytes:
        """The ids of a word with the single space before it."""
        if word.isalpha():
            return self._merge(" " + word)  # letters are one pre-token
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Spaces
        if word[:-1].isalpha():
            return self.words[word[:-1]] + self.pre_tokens[word[-1]]
        return self._split_ids(" " + word)

    def _split_ids(self, text: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, self.split(text)))

    def _scan(self, letters: bytes) -> list[int]:
        size, rank_of = self.size, self.ranks.get
        parts = [self.first[b] for b in letters]
        ranks = [self.byte_ranks[a][b] for a, b in zip(letters, letters[1:])]
        while ranks and (low := min(ranks)) != _NEVER:
            i = ranks.index(low)
            parts[i] = self.merged[low]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] * size + parts[i + 1], _NEVER)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] * size + parts[i], _NEVER)
        return parts

    def _heap(self, letters: bytes) -> list[int]:
        parts = [self.first[b] for b in letters]
        n, size, rank_of = len(parts), self.size, self.ranks.get
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [
            (rank, i)
            for i in range(n - 1)
            if (rank := rank_of(parts[i] * size + parts[i + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or rank_of(parts[i] * size + parts[j]) != rank:
                continue  # one of the two parts has since been merged
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    new = rank_of(parts[left] * size + parts[after[left]])
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> list[int]:
        return self.encode_array(text).tolist()

    def encode_array(self, text: str) -> np.ndarray:
        """The ids of a text, as an array."""
        ids: list[bytes] = []
        for piece in self.cut(text) if self.special else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            # No pre-token spans a single space between two words, so words
            # are looked up whole; other texts go through the pattern.
            start, *words = piece.split(" ")
            try:
                if words and start[-1:].isspace():
                    raise _Spaces
                spaced = b"".join(map(self.words.__getitem__, words))
                ids += self._split_ids(start), spaced
            except _Spaces:
                ids.append(self._split_ids(piece))
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def load_vocabulary(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY):
    """Read a vocabulary file on the driver and hand it to the executors.

    ``folder`` defaults to the folder named by the environment variable
    TOKENIZER_DIR.  The file has a fixed size, whatever the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(BytePairs(f.read()))


def encode(vocabulary, text: Column | str) -> Column:
    """The token ids (``array<int>``) of a text column; special tokens' strings become their ids."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, found, ends = vocabulary.value, [], [0]
        for text in texts:
            own = encoder.encode_array(text.as_py() or "")
            found.append(own)
            ends.append(ends[-1] + len(own))
        values = np.concatenate(found) if found else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return ids(text)


def decode(vocabulary, ids: Column | str) -> Column:
    """The text that a column of token ids stands for, special tokens included."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        decoder = vocabulary.value
        values = lists.values.to_numpy()
        ends = lists.offsets.to_numpy()
        return pa.array(
            [decoder.decode(values[i:j].tolist()) for i, j in zip(ends, ends[1:])], pa.string()
        )

    return texts(ids)


def tokenize(docs: DataFrame, folder: str | None = None, keep: list[str] = ()) -> DataFrame:
    """Token ids and the text they decode to, one row per document: doc_id, ids, decoded.

    ``keep`` names columns of ``docs`` to return as well.
    """
    vocabulary = load_vocabulary(docs.sparkSession, folder)
    encoded = docs.select("doc_id", *keep, encode(vocabulary, "text").alias("ids"))
    return encoded.withColumn("decoded", decode(vocabulary, "ids"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its token count and digests of its ids and of their round trip to text."""
    return tokenize(read_table(spark, root, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
