"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes what the one before kept and returns it as a table of its own,
so a failed run can go on from the last stage that was written.  All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import tokenize
from strata.llm.decontamination import benchmark_hits, broadcast_benchmark
from strata.llm.near_duplicates import near_duplicates
from strata.llm.personal_data import redact_personal_data
from strata.llm.quality_classifier import THRESHOLD, score_quality
from strata.session import run_dir
from strata.sources.tables import read_table

#: Test items with fewer words, such as short answers, are found in ordinary text too.
FEWEST_WORDS = 4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(score_quality(docs, read_table(spark, sf_dir, "labels")) >= THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, if any has one.

    Documents are told apart by id and text together, so different texts under
    one id are judged each on its own, and repeated rows count as one.
    """
    row = F.xxhash64("doc_id", "text")
    own = "_row" + "_" * max(map(len, docs.columns))  # longer than any column's name
    found = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("row"), "component_id").distinct()
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = (
        docs.select(row.alias("row"), "doc_id")
        .join(groups, "row")
        .groupBy("component_id")
        .agg(first.alias(own))
        .select(own)
    )
    return docs.withColumn(own, row).join(kept, own, "left_semi").dropDuplicates([own]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark, or a whole item that is shorter.

    One occurrence decides.  Items of under ``FEWEST_WORDS`` words are no
    evidence, however often they occur.
    """
    scanner = broadcast_benchmark(read_table(spark, sf_dir, "benchmark"), fewest=FEWEST_WORDS)
    return docs.where(benchmark_hits(scanner, docs["text"])["n_hit"] == 0)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encoded = tokenize(docs, keep=["text"])
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
