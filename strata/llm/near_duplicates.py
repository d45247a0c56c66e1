"""Near-duplicate documents, by min-max hashing.

A document is its set of word shingles.  Each hash function gives two values of
a signature, the smallest and the largest over the set, so a signature takes
half as many hash evaluations as its length.  Documents that agree in a band of
their signatures are candidates, and their full sets decide.

Documents with equal sets count as one from the start.  Within a band's bucket,
members are first compared with one leader, the member that meets most others in
all its buckets, and again with random leaders while that finds many links.  What is left are members of different components.  In
small buckets each pair of them is compared.  Members of crowded buckets, such as
texts around a common passage, meet by their rarest shingles instead: two sets
that are alike share one so early in the order of rarity that most other pairs
never meet, and none that is alike is missed.  So a large group costs a few
comparisons a document, and no bucket is capped.

Null and empty texts have no shingles and link with nothing; a text with fewer
words than a shingle is one shingle.  Documents that share an id share their
links.  A document without an id has no component and is kept.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from strata.llm.components import connected_components
from strata.session import shared_dir
from strata.sources.tables import read_table

#: Words in a shingle, and the similarity (in percent) from which documents are linked.
WORDS, PERCENT = 5, 80
#: With 20 bands of 4 values, a pair at a similarity of 0.8 is missed once in 38,000 times.
BANDS, ROWS = 20, 4
#: Pairs whose sketches of 64 bits differ in more aren't compared: over five standard
#: deviations from what is expected at a similarity of 0.8.
FAR = 20
#: Buckets get new leaders while those link so large a share of the documents.
FEW = 0.01

#: Buckets with more members of different components than this are crowded.
CROWD = 32

#: The values of a signature that each band takes.  A hash function's smallest and largest
#: value agree together less often than independent ones, so no band has both: the largest
#: are shifted by one band.
BAND_VALUES = np.arange(BANDS * ROWS).reshape(ROWS, BANDS).T.copy()
BAND_VALUES[:, ROWS // 2 :] = np.roll(BAND_VALUES[:, ROWS // 2 :], 1, axis=0)

_LOWER = bytes(range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASHES = np.random.default_rng(7).integers(0, 1 << 63, (2, BANDS * ROWS // 2), np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    if not found:
        return hashes
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total * _MIX) ^ hashes[i : i + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique(total * _MIX)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest values under each hash function, then the largest."""
    slopes, shifts = _HASHES
    low, high = None, None
    for at in range(0, len(found), 4096):
        values = found[at : at + 4096, None] * (slopes | np.uint64(1)) + shifts
        values ^= values >> np.uint64(32)
        values *= _MIX
        least, most = values.min(axis=0), values.max(axis=0)
        low = least if low is None else np.minimum(low, least)
        high = most if high is None else np.maximum(high, most)
    return np.concatenate([low, high])


def describe(text: Column | str, words: int) -> Column:
    """``struct<n_shingles, same, bands, sketch>`` of a text column; ``same`` tells equal sets."""
    kind = pa.struct(
        [
            ("n_shingles", pa.int64()),
            ("same", pa.binary()),
            ("bands", pa.list_(pa.int64())),
            ("sketch", pa.int64()),
        ]
    )

    @F.arrow_udf("struct<n_shingles: bigint, same: binary, bands: array<bigint>, sketch: bigint>")
    def described(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shingles(text.as_py(), words)
            if not len(found):
                rows.append({"n_shingles": 0})
                continue
            values = signature(found)
            bands = [
                xxh3_64_intdigest(band.tobytes(), i) - (1 << 63)
                for i, band in enumerate(values[BAND_VALUES])
            ]
            bits = np.packbits((values[:64] >> np.uint64(7)).astype(np.uint8) & 1)
            rows.append(
                {
                    "n_shingles": len(found),
                    "same": xxh3_128_digest(found.tobytes()),
                    "bands": bands,
                    "sketch": int(bits.view(np.int64)[0]),
                }
            )
        return pa.array(rows, kind)

    return described(text)


def similar(a: Column | str, b: Column | str, words: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts are at least ``percent`` percent alike."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        known = lru_cache(32)(lambda text: shingles(text, words))
        found = []
        for x, y in zip(left, right):
            x, y = known(x.as_py()), known(y.as_py())
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    return alike(a, b)


def shingles_of(text: Column | str, words: int) -> Column:
    """The distinct shingles of a text column, as an array of 64-bit hashes."""

    @F.arrow_udf("array<bigint>")
    def found(texts: pa.Array) -> pa.Array:
        sets = [shingles(text.as_py(), words).view(np.int64) for text in texts]
        offsets = np.cumsum([0, *map(len, sets)])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)]))
        )

    return found(text)


def rare_in_common(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs x and y of ``texts`` (doc_id, text, root) that may be alike, of different roots.

    Each set is put in order of how many texts have a shingle.  From the first
    shingle that two sets share, at most the rest of either can be common; pairs
    for which that is too little are left out.  Most that remain are nearly alike.
    """
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text")).dropDuplicates(["row"])
    sets = texts.select("doc_id", "root", "row", shingles_of("text", words).alias("all"))
    each = sets.select(
        "doc_id", "root", "row", F.size("all").alias("n"), F.explode("all").alias("shingle")
    ).checkpoint()
    # Shingles of one text only come first in its order, and join with nothing.
    texts_with = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    last_first = Window.partitionBy("row").orderBy(F.desc("texts"), F.desc("shingle"))
    ordered = (
        each.join(texts_with, "shingle")
        .withColumn("left", F.row_number().over(last_first))
        .where(100 * F.col("left") >= percent * F.col("n"))
        .select("shingle", F.struct("doc_id", "root", "n", "left").alias("y"))
        .checkpoint()
    )
    x, y = F.col("x"), F.col("y")
    # Of two sets, the smaller one has to share an earlier shingle.
    smaller = ordered.where((100 + percent) * y["left"] >= 2 * percent * y["n"])
    return smaller.withColumnRenamed("y", "x").join(ordered, "shingle").where(
        (x["root"] != y["root"])
        & (x["n"] <= y["n"])
        & ((100 + percent) * F.least(x["left"], y["left"]) >= percent * (x["n"] + y["n"]))
    )


def link_texts(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame | None:
    """The smallest document that each of ``sets`` is linked to, directly or not: node, root.

    ``sets`` has one row for each distinct shingle set: doc_id, n_shingles,
    bands and sketch.
    """
    member = F.struct("doc_id", "n_shingles", "sketch")
    buckets = sets.select(F.explode("bands").alias("band"), member.alias("member"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    buckets = buckets.join(shared, "band").checkpoint()
    involved = buckets.groupBy("member.doc_id").agg(F.sum("met").alias("met")).checkpoint()
    buckets = buckets.drop("met")
    texts = docs.select("doc_id", "text").join(involved, "doc_id", "left_semi").checkpoint()

    x, y = F.col("x"), F.col("y")
    fewer = F.least(x["n_shingles"], y["n_shingles"])
    more = F.greatest(x["n_shingles"], y["n_shingles"])
    possible = (
        (x["doc_id"] != y["doc_id"])
        & (100 * fewer >= percent * more)
        & (F.bit_count(x["sketch"].bitwiseXOR(y["sketch"])) <= FAR)
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of the pairs of members x and y whose full sets are alike."""
        ids = pairs.select(
            F.least(x["doc_id"], y["doc_id"]).alias("a"), F.greatest(x["doc_id"], y["doc_id"]).alias("b")
        ).distinct()
        return (
            ids.join(texts.toDF("a", "text_a"), "a")
            .join(texts.toDF("b", "text_b"), "b")
            .where(similar("text_a", "text_b", words, percent))
            .select("a", "b")
        )

    stars, turn, n_sets = None, 0, involved.count()
    while True:
        # Members with their components so far, where a bucket has several.
        if stars is None:
            rooted = buckets.withColumn("root", F.col("member.doc_id")).join(
                involved.withColumnRenamed("doc_id", "root"), "root"
            )
            # The text that near copies were made from meets more of them than any copy does.
            order = F.struct(-F.col("met"), "root")
        else:
            rooted = (
                buckets.join(stars, F.col("member.doc_id") == F.col("node"), "left")
                .withColumn("root", F.coalesce("root", "member.doc_id"))
                .drop("node")
            )
            mixed = rooted.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b"))
            rooted = rooted.join(mixed.where("a < b").select("band"), "band")
            order = F.xxhash64("member.doc_id", F.lit(turn))
        leaders = rooted.groupBy("band").agg(
            F.min_by(F.struct("member", "root"), order).alias("leader")
        )
        led = (
            rooted.join(leaders, "band")
            .where(F.col("root") != F.col("leader.root"))
            .select(F.col("member").alias("x"), F.col("leader.member").alias("y"))
            .where(possible)
        )
        found = confirmed(led).checkpoint()
        links = found.count()
        if links <= FEW * n_sets:
            break
        stars = connected_components(found if stars is None else found.union(stars))
        turn += 1

    # Leaders hardly link any more: compare what is left, across components.
    sizes = rooted.groupBy("band").agg(F.count("*").alias("members"))
    left = rooted.join(sizes, "band").select("band", "member", "root", "members").checkpoint()
    few = left.where(F.col("members") <= CROWD)
    other = few.select("band", F.col("member").alias("y"), F.col("root").alias("other"))
    rest = (
        few.withColumnRenamed("member", "x")
        .join(other, "band")
        .where((F.col("root") < F.col("other")) & possible)
        .select("x", "y")
    )
    crowded = left.where(F.col("members") > CROWD).select("member.doc_id", "root").distinct()
    if not crowded.isEmpty():
        pairs = rare_in_common(texts.join(crowded, "doc_id"), words, percent)
        ids = [F.struct(F.col(f"{c}.doc_id")).alias(c) for c in "xy"]
        rest = rest.select(ids).union(pairs.select(ids))
    found = confirmed(rest).union(found).checkpoint()
    if not found.isEmpty():
        stars = connected_components(found if stars is None else found.union(stars))
    return stars


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its smallest id) and kept."""
    shared_dir(docs.sparkSession)  # registers the folder that checkpoint() writes to
    docs = docs.select("doc_id", "text")
    described = docs.select("doc_id", describe("text", words).alias("d")).select("doc_id", "d.*")
    described = described.checkpoint()
    sets = (
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("same")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )
    stars = link_texts(docs, sets, words, percent)
    classes = sets.select("same", F.col("doc_id").alias("first"))
    if stars is not None:
        classes = classes.join(stars, F.col("first") == F.col("node"), "left").select(
            "same", F.coalesce("root", "first").alias("first")
        )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return described.join(classes, "same", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are at least 80 percent alike in their pairs of words."""
    return near_duplicates(read_table(spark, root, "documents"), words=2)
