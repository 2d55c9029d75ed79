"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents the stage before it kept, and the data folder, and
returns documents with the same columns; the last one returns the packed pieces. ``run`` writes every
stage to the shared scratch folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.language_id import UNKNOWN, fit_language_filters, predicted_language
from courierflow.llm.mixing import mix_sources
from courierflow.llm.ngram_join import similar_groups
from courierflow.llm.packing import pack_documents
from courierflow.llm.scratch import stored
from courierflow.llm.secret_scan import without_secrets

#: A text is in no known language if the best one knows a smaller share of its n-grams.
MIN_COVERAGE = 0.2


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each, since ids may be null or repeat.

    They are stored, since the numbers follow how the input is split, which may change from one scan to the next.
    """
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents have, if any is labelled."""
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = predicted_language("doc.text", filters)
    rows = docs.select(F.struct("*").alias("doc")).withColumn("found", found)
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.coverage") >= MIN_COVERAGE)).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = _numbered(docs)
    groups = similar_groups(rows.select("row", "doc.text"), id_col="row")
    return rows.join(groups.where("id != component").select("id"), F.col("row") == F.col("id"), "left_anti").select("doc.*")


def redacted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    columns = docs.columns
    docs = docs.withColumn("text", without_secrets("text"))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their share of words."""
    rows = _numbered(docs)
    mix = mix_sources(rows.select("row", "doc.text", "doc.source"), id_col="row").where("copies > 0")
    taken = rows.join(mix.select("id", "copies"), F.col("row") == F.col("id"))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", redacted),
    ("mixing sources", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
