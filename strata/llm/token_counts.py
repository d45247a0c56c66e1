"""Token counts of a text column under a unigram vocabulary.

A text's tokens are the pieces of its likeliest segmentation.  Pieces never
span the start of a word, so the distinct words of a batch are segmented alone,
and words with a common prefix share its forward scores: the words' trie is
walked depth first (in sorted order), each of its nodes is scored once, and the
count at every terminal node is remembered for later batches.

Equally likely segmentations count as the one with fewest pieces.  A character
without a piece falls back to one token for each of its UTF-8 bytes.  Null and
empty texts have no words and no tokens.
"""

from __future__ import annotations

import math
import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"

#: The sign that vocabularies use for a space.
SPACE = "▁"
#: How much less likely than the rarest piece a character without a piece is.
UNKNOWN_PENALTY = 10.0
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

# A word with all spaces before it, or spaces at the end of a text.
_words = re.compile(r" *[^ ]+| +$").findall


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from the most to the least frequent, by Zipf's law."""
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def read_pieces(folder: str | None = None, name: str = VOCABULARY) -> list[str]:
    """A vocabulary's pieces in their order, without control, unknown and byte entries.

    ``folder`` defaults to the folder named by the environment variable
    TOKENIZER_DIR.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    return [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


class UnigramCounter:
    """Counts the pieces of words; remembers the counts of words met so far."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}
        # Pieces as a trie read from their last character backwards.
        self.endings: dict = {}
        for piece, score in scores.items():
            node = self.endings
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = score

    def __reduce__(self):
        return UnigramCounter, (self.scores,)

    def learn(self, words: set[str]) -> None:
        """Store the counts of distinct words, scoring each prefix that they share once."""
        forward, before = [(0.0, 0)], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last = word[end - 1]
                score, less = forward[end - 1]
                # Scores add up and counts are negated, so the largest pair is best.
                best = (score + self.unknown, less - len(last.encode("utf-8", "replace")))
                node, start = self.endings.get(last), end - 1
                while node is not None:
                    if "" in node:
                        score, less = forward[start]
                        found = (score + node[""], less - 1)
                        if found > best:
                            best = found
                    if not start:
                        break
                    start -= 1
                    node = node.get(word[start])
                forward.append(best)
            self.counts[word] = -forward[-1][1]
            before = word

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens in each list of words."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        self.learn(set().union(*texts).difference(self.counts))
        return [sum(map(self.counts.__getitem__, words)) for words in texts]


def words_of(text: str) -> list[str]:
    """A text's words, each with the spaces before it; a text starts as if after a space."""
    return _words(" " + text) if text else []


def token_counts(counter, text: Column | str, together: int = 500) -> Column:
    """``struct<n_words, n_tokens>`` of a text column; ``together`` texts share one trie."""

    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        n_words, n_tokens = [], []
        for at in range(0, len(texts), together):
            split = [words_of(t.as_py()) for t in texts.slice(at, together)]
            n_words += map(len, split)
            n_tokens += counter.value.count(split)
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
            names=["n_words", "n_tokens"],
        )

    return counts(text)


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_tokens."""
    # A vocabulary has a fixed size, whatever the corpus.
    scores = {p.replace(SPACE, " "): s for p, s in zipf_scores(read_pieces(folder)).items()}
    counter = docs.sparkSession.sparkContext.broadcast(UnigramCounter(scores))
    return docs.select("doc_id", token_counts(counter, "text").alias("found")).select(
        "doc_id", "found.*"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document costs to train on."""
    return count_tokens(read_table(spark, root, "documents"))
