"""Finding personal data in documents, and learning from its surroundings to find more.

Four kinds have a form that can be searched for: e-mail addresses, IP addresses,
card numbers and phone numbers.  What is found seeds a bootstrapped search for
identifiers of other forms: the two words before a seed are a lexical pattern;
each pattern is linked with all tokens with digits that follow it; a pattern
scores the mean of its distinct instances, and an instance the best of its
patterns, turn by turn.  Numbers that follow a high-confidence pattern are
personal data too, of the kind ``context``.

Null and empty texts have none.  Rows that share an id and a text share their
spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import count_kind, find_spans, in_order, listing, redact
from strata.session import shared_dir
from strata.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

#: A pattern is trusted from this score on, and from so many distinct seeds.
CONFIDENCE, SUPPORT = 0.8, 5
TURNS = 3

# Possessive repeats and looking back keep the search linear in long runs of
# characters.  A match may also start where the last one ended (\G).
_EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?+[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A token with a digit, less the punctuation that ends it.
_TOKEN = (
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9](?:[^\x20\x09-\x0D]*[^\x20\x09-\x0D.,;:!?)])?"
)
# Identifiers that a pattern may discover: seven digits or more, and no letters.
_NUMBER = r"^[(#]?[0-9](?:[().,/#-]*+[0-9]){6,}+$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of 10."""

    def add(total: Column, digit: Column, i: Column) -> Column:
        twice = digit * (1 + i % 2)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    each = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), i.alias("i"))
    )
    return F.aggregate(each, F.lit(0), lambda total, x: add(total, x["d"], x["i"])) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
        ),
    )


def known_forms(text: Column) -> Column:
    """The spans of e-mail and IP addresses, card numbers and phone numbers."""
    return in_order(
        find_spans(text, _EMAIL, "email", 0, when=text.contains("@")),
        find_spans(text, _IP, "ip", 1, _is_ip),
        find_spans(text, _CARD, "card", 2, _is_card, when=text.rlike("[0-9](?:[ -]?[0-9]){11}")),
        find_spans(
            text,
            _PHONE,
            "phone",
            3,
            lambda value: F.length(_digits(value)).between(9, 15),
            when=text.contains("+"),
        ),
    )


def trusted_patterns(occurrences: DataFrame) -> DataFrame:
    """Lexical patterns that personal data nearly always follows: one column, before.

    ``occurrences`` has a row for each token: before, value, seed (it has a
    known form) and open (it may be discovered).  A token that is neither
    counts against its patterns.
    """
    links = (
        occurrences.where("before <> ''")
        .groupBy("before", F.xxhash64("value").alias("instance"))
        .agg(F.max("seed").alias("seed"), F.max("open").alias("open"))
    )
    seeded = links.groupBy("before").agg(F.count_if("seed").alias("seeds"))
    links = links.join(seeded.where(F.col("seeds") >= SUPPORT), "before").checkpoint()
    scored = links.withColumn("score", F.col("seed").cast("double"))
    for turn in range(TURNS):
        patterns = scored.groupBy("before").agg(F.avg("score").alias("trust"))
        if turn == TURNS - 1:
            break
        best = links.join(patterns, "before").groupBy("instance").agg(F.max("trust").alias("best"))
        score = F.when(F.col("seed"), 1.0).when(F.col("open"), F.col("best")).otherwise(0.0)
        scored = links.join(best, "instance").withColumn("score", score).checkpoint()
    return patterns.where(F.col("trust") >= CONFIDENCE).select("before")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, a hash of its text, and its spans in order."""
    shared_dir(docs.sparkSession)  # registers the folder that checkpoint() writes to
    text = F.col("text")
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    # Texts are read once; what is kept of them is small.
    found = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select(
            "doc_id",
            "text_hash",
            known_forms(text).alias("known"),
            find_spans(text, _TOKEN, "context", len(KINDS)).alias("tokens"),
        )
        .withColumn(
            "tokens",
            F.filter("tokens", lambda t: ~F.exists("known", lambda k: overlaps(t, k))),
        )
        .checkpoint()
    )
    is_open = F.col("span.value").rlike(_NUMBER)
    tokens = found.select("doc_id", "text_hash", F.explode("tokens").alias("span")).select(
        "*", F.col("span.before").alias("before"), is_open.alias("open")
    )
    seeds = found.select(F.explode("known").alias("span"))
    patterns = trusted_patterns(
        seeds.select("span.before", "span.value", F.lit(True).alias("seed"), F.lit(False).alias("open"))
        .unionByName(tokens.select("before", "span.value", F.lit(False).alias("seed"), "open"))
    )
    discovered = (
        tokens.where("open")
        .join(patterns, "before", "left_semi")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.collect_set("span").alias("more"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    every = F.when(F.col("more").isNull(), F.col("known")).otherwise(in_order("known", "more"))
    return found.join(discovered, same, "left").select("doc_id", "text_hash", every.alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<email>``."""
    own = "_found" + "_" * max(map(len, docs.columns))  # longer than any column's name
    found = (
        find_personal_data(docs)
        .where(F.size("spans") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select(F.struct("doc_id", "text_hash", "spans").alias(own))
    )
    same = docs["doc_id"].eqNullSafe(F.col(own)["doc_id"]) & (
        F.xxhash64(docs["text"]) == F.col(own)["text_hash"]
    )
    text = F.when(F.col(own).isNotNull(), redact(docs["text"], F.col(own)["spans"])).otherwise(
        docs["text"]
    )
    return docs.join(found, same, "left").select(
        *[text.alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns]
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data left in documents: counts of each kind, and where all of it is."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"].isin(KINDS))
    return find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listing(known).cast("binary"), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    )
