"""Near-duplicate embeddings, by cosine within the cells of a spherical k-means.

Equal vectors count as one from the start, and only vectors of one length are
compared.  For each length, centroids are fitted to a bounded sample; every vector then has a home cell, and is also a guest in each cell
whose border is so near that a linked vector may lie beyond it.  A cell's
vectors are compared in blocks of bounded size, so a cell may hold any share of
them.  A block returns link counts and one link for each vector, to the
smallest one that it is connected with there, never all pairs.

Vectors that are null, zero, or hold null or non-finite components link with
nothing.  Rows with a null id get no component, link
with nothing and are kept; rows that share an id are one vector each, and share
the component.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import shared_dir
from strata.sources.tables import read_table

COSINE = 0.95
#: Vectors that centroids are fitted to, at most; taken by a hash of their ids.
SAMPLE = 20_000
#: Vectors wanted in a cell, and compared in a block at most (on average).
CELL, BLOCK = 2000, 2000
#: How far linked vectors may lie apart across a cell's border, in standard
#: deviations of a random displacement.  The square root of the vectors' length
#: finds every link; 4 misses about one in 30,000 of those at the border.
REACH = 4.0


def fit_centroids(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means on unit vectors."""
    random = np.random.default_rng(0)
    centroids = vectors[random.choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def _matrix(vectors) -> np.ndarray:
    found = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def cells_of(vector: Column | str, centroids, cosine: float, reach: float) -> Column:
    """The cells that a vector visits among those of its length, its home first.

    ``centroids`` has them by length; vectors of any other length share one cell.
    """

    def visits(vectors: list, centres: np.ndarray) -> list[list[int]]:
        dots = _matrix(vectors) @ centres.T
        home = dots.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
        margin = min(1.0, reach / math.sqrt(centres.shape[1])) * math.sqrt(1 - cosine**2)
        near = dots.max(axis=1, keepdims=True) - dots <= margin * apart[home]
        near[np.arange(len(home)), home] = False
        return [[int(h), *np.flatnonzero(n).tolist()] for h, n in zip(home, near)]

    @F.arrow_udf("array<int>")
    def visited(vectors: pa.Array) -> pa.Array:
        values = vectors.to_pylist()
        found = [[0] for _ in values]
        lengths = np.array([len(v) for v in values], np.int64)
        for length, centres in centroids.value.items():
            own = np.flatnonzero(lengths == length)
            if len(own):
                for i, cells in zip(own, visits([values[i] for i in own], centres)):
                    found[i] = cells
        return pa.array(found, pa.list_(pa.int32()))

    return visited(vector)


def link_block(cosine: float):
    """A function that links the targets and queries of one block of a cell."""

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        targets, queries = block[block.target], block[~block.target]
        if targets.empty or queries.empty:
            return pd.DataFrame({"vec_id": [], "n_links": [], "root": []})
        a, b = targets.vec_id.to_numpy(), queries.vec_id.to_numpy()
        close = _matrix(targets.vector) @ _matrix(queries.vector).T >= cosine
        close &= a[:, None] != b[None, :]
        sizes = queries.copies.to_numpy(), targets.copies.to_numpy()
        n_targets, n_queries = close @ sizes[0], np.zeros(len(b), np.int64)
        # A guest's link counts for it here only if its partner doesn't visit its home.
        homes = queries.visited.str[0].to_numpy()
        cell, visits = block.cell.iat[0], targets.visited.to_list()
        for q in np.flatnonzero(close.any(axis=0) & (homes != cell)):
            own = [t for t in np.flatnonzero(close[:, q]) if homes[q] not in visits[t]]
            n_queries[q] = sizes[1][own].sum()
        # Labels sink to the smallest id in each of the block's components.
        most = np.iinfo(np.int64).max
        label_a, label_b = a.copy(), b.copy()
        while True:
            least_a = np.minimum(label_a, np.where(close, label_b[None, :], most).min(axis=1))
            least_b = np.minimum(label_b, np.where(close, least_a[:, None], most).min(axis=0))
            if (least_a == label_a).all() and (least_b == label_b).all():
                break
            label_a, label_b = least_a, least_b
        found = pd.DataFrame(
            {
                "vec_id": np.concatenate([a, b]),
                "n_links": np.concatenate([n_targets, n_queries]),
                "root": np.concatenate([label_a, label_b]),
            }
        )
        return found[(found.n_links > 0) | (found.root < found.vec_id)]

    return linked


def link_embeddings(
    embeddings: DataFrame, cosine: float = COSINE, reach: float = REACH
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the smallest id) and kept."""
    spark = embeddings.sparkSession
    shared_dir(spark)  # registers the folder that checkpoint() writes to
    values = F.col("embedding").cast("array<double>")
    norm = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    usable = (norm > 0) & (norm < float("inf"))  # false or null for all other kinds of vector
    rows = embeddings.select(
        "vec_id", F.when(usable & F.col("vec_id").isNotNull(), values).alias("vector")
    )
    classes = (
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    length = F.size("vector")
    lengths = classes.groupBy(length).count().collect()
    if not lengths:
        return rows.select(
            "vec_id",
            F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    classes = classes.checkpoint()
    fitted = {}
    for own, n in lengths:
        if n > CELL:  # fewer share one cell
            sampled = classes.where(length == own).orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
            sample = _matrix(sampled.toPandas().vector)
            fitted[own] = fit_centroids(sample, max(1, min(math.ceil(n / CELL), len(sample) // 20)))
    centroids = spark.sparkContext.broadcast(fitted)

    visits = (
        classes.withColumn("length", length)
        .withColumn("visited", cells_of("vector", centroids, cosine, reach))
        .withColumn("cell", F.explode("visited"))
        .withColumn("at_home", F.col("cell") == F.col("visited")[0])
        .checkpoint()
    )
    # A row for each cell: as few as the centroids, which are broadcast too, and the lengths.
    blocks = visits.groupBy("length", "cell").agg(
        F.ceil(F.count_if("at_home") / BLOCK).cast("int").alias("t_blocks"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("q_blocks"),
    )
    dealt = visits.join(F.broadcast(blocks.where("t_blocks > 0")), ["length", "cell"])
    number = F.xxhash64("vec_id")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["length", "cell", "vec_id", "vector", "copies", "visited"]
    targets = dealt.where("at_home").select(
        *columns,
        F.lit(True).alias("target"),
        F.pmod(number, "t_blocks").cast("int").alias("t"),
        every("q_blocks").alias("q"),
    )
    queries = dealt.select(
        *columns,
        F.lit(False).alias("target"),
        every("t_blocks").alias("t"),
        F.pmod(number, "q_blocks").cast("int").alias("q"),
    )
    links = (
        targets.unionByName(queries)
        .groupBy("length", "cell", "t", "q")
        .applyInPandas(link_block(cosine), "vec_id long, n_links long, root long")
        .checkpoint()
    )
    stars = connected_components(links.select("vec_id", "root"))
    counts = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    found = (
        classes.withColumnRenamed("vec_id", "first")
        .join(counts, "first", "left")
        .join(stars, F.col("first") == F.col("node"), "left")
        .select("vector", "copies", "others", F.coalesce("root", "first").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(found, "vector", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and which one of each to keep."""
    return link_embeddings(read_table(spark, root, "embeddings"))
