"""Finding credentials in documents, with a trigram index to choose what to search.

Each rule is a regular expression.  From its mandatory literals follows a
Boolean query of trigrams that every matching text satisfies.  An inverted
index lists, for each trigram in these queries and each block of ids, the
documents that contain it; intersecting and uniting these lists gives a rule's
candidates, which its expression then verifies.  Rules without mandatory
trigrams search every text.

Null and empty texts have no secrets.  Documents that share an id share their
candidates, and each is verified on its own text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import count_kind, find_spans, in_order, listing, no_spans
from strata.sources.tables import read_table

#: Documents in one block of the index: a posting list holds so many ids at most.
BLOCK = 4096


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None
    base: bool = False


ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

# Public formats of credentials.
RULES = [
    Rule(
        "assign",
        ASSIGNED,
        lambda value: F.char_length(F.regexp_extract(value, ASSIGNED, 2)) >= 8,
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", lambda value: F.char_length(value) >= 16, base=True),
    Rule("hex", r"[0-9a-f]{32,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,255}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

# A query is a conjunction of clauses; a clause holds alternatives, each a set
# of trigrams that must all occur.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams that every text matching ``pattern`` contains, in lower case."""
    query: Query = []

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            clause = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            query.append(sorted(clause, key=sorted))

    def strings_of(items) -> set[str] | None:
        """All texts that a part stands for, or None if they can't be listed."""
        found = {""}
        for op, value in items:
            if op is syntax.LITERAL:
                more = {chr(value).lower()}
            elif op is syntax.SUBPATTERN:
                more = strings_of(value[-1])
            elif op is syntax.BRANCH:
                each = [strings_of(branch) for branch in value[1]]
                more = None if None in each else set().union(*each)
            elif op is syntax.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is syntax.LITERAL:
                more = {"", *(strings_of(value[2]) or ())}
            else:
                more = None
            if more is None:
                return None
            found = {a + b for a in found for b in more}
        return found

    run = {""}
    for item in _parser.parse(pattern):
        more = strings_of([item])
        if more is None:
            close(run)
            run = {""}
        else:
            run = {a + b for a in run for b in more}
    close(run)
    return query


def posted() -> Column:
    """What posting lists hold for a document: a hash of its id, which null ids have too."""
    return F.xxhash64("doc_id")


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """An inverted index of ``docs``: a row for each block of ids, a column of keys for each trigram."""
    # As a lambda's argument, the lower-case text is made once for all trigrams.
    present = F.transform(
        F.array(F.lower("text")),
        lambda text: F.array_compact(F.array(*[F.when(text.contains(t), t) for t in trigrams])),
    )[0]
    known = docs.select("doc_id", posted().alias("key"), present.alias("present"))
    return known.where(F.size("present") > 0).groupBy(F.floor(F.col("doc_id") / BLOCK)).agg(
        *[
            F.collect_set(F.when(F.array_contains("present", t), F.col("key"))).alias(t)
            for t in trigrams
        ]
    )


def candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Which rules documents may match: the key of an id, and an array of kinds."""
    trigrams = sorted({t for q in queries.values() for clause in q for some in clause for t in some})

    def postings(trigram: str) -> Column:
        return F.col(f"`{trigram}`")

    def matching(query: Query) -> Column:
        clauses = [
            reduce(
                F.array_union,
                [reduce(F.array_intersect, map(postings, sorted(some))) for some in clause],
            )
            for clause in query
        ]
        return reduce(F.array_intersect, clauses)

    def named(kind: str) -> Column:
        return F.transform(
            matching(queries[kind]),
            lambda key: F.struct(key.alias("key"), F.lit(kind).alias("kind")),
        )

    return (
        trigram_index(docs, trigrams)
        .select(F.explode(F.concat(*map(named, queries))).alias("found"))
        .groupBy("found.key")
        .agg(F.collect_set("found.kind").alias("kinds"))
    )


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and the spans of its secrets, in order."""
    docs = docs.select("doc_id", "text")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    if queries:
        docs = docs.withColumn("key", posted()).join(candidates(docs, queries), "key", "left")

    def spans(rank: int, rule: Rule) -> Column:
        every = find_spans(F.col("text"), rule.pattern, rule.kind, rank, rule.keep)
        if rule.kind not in queries:
            return every
        return F.when(F.array_contains("kinds", rule.kind), every).otherwise(no_spans())

    return docs.select(
        "doc_id", in_order(*[spans(i, r) for i, r in enumerate(rules)]).alias("spans")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials left in documents: counts of the common kinds, and where all of them are."""
    base = [r.kind for r in RULES if r.base]
    spans = F.col("spans")
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(
            listing(F.filter(spans, lambda s: s["kind"].isin(base))).cast("binary"), 256
        ).alias("base_sha256"),
        listing(spans).alias("spans"),
    )
