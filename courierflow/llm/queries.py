"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.chat import render_chats
from courierflow.llm.conversation_repair import COUNTS, plan_repairs, repaired_digests, repaired_turns
from courierflow.llm.embedding_dedup import near_duplicates
from courierflow.llm.language_id import fit_language_filters, predicted_language
from courierflow.llm.mixing import mix_sources
from courierflow.llm.ngram_join import similar_groups
from courierflow.llm.packing import pack_documents
from courierflow.llm.phrases import mine_phrases
from courierflow.llm.piece_encoding import encode_documents
from courierflow.llm.quality import FIELDS, bad_chunks, fit_limits, is_kept, text_quality
from courierflow.llm.scratch import stored
from courierflow.llm.secret_scan import secret_spans
from courierflow.llm.substring_dedup import remove_repeats
from courierflow.llm.toxicity import fit_toxicity, toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _share(id_col: str, parts: int):
    """A document's part among ``parts`` by the CRC of its id as text; splits rows for fitting from held-out ones."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, each with a checksum of its token ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the compression bands for every document."""
    docs = stored(read(spark, data_dir, "documents").select("doc_id", text_quality("text").alias("quality")))
    limits, quality = fit_limits(docs), F.col("quality")
    return docs.select("doc_id", *[f"quality.{f}" for f in FIELDS], "quality.ratio", bad_chunks(quality, limits).alias("bad_chunks"),
                       "quality.base_failed", is_kept(quality, limits).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(_share("doc_id", 4) == 2, F.lit(False))
    filters = fit_language_filters(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language("text", filters).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and offsets of the credentials in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "literal")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(_share("doc_id", 5) != 0)
    model = fit_toxicity(docs, labels)
    held_out = F.coalesce(_share("doc_id", 5) == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources, weighing 1, 2, 3 in turn, takes of every document."""
    mix = mix_sources(read(spark, data_dir, "documents"))
    return mix.select(F.col("id").alias("doc_id"), F.col("words").alias("size"), F.col("source_words").alias("source_size"),
                      "target", "taken", "rate", "copies")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document: runs of five words, similarity of 0.8 or more."""
    groups = similar_groups(read(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every embedding, of which one vector is kept."""
    groups = near_duplicates(read(spark, data_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest state of every logged conversation, with role markers."""
    return render_chats(read(spark, data_dir, "conversations")).withColumnRenamed("id", "conv_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    rest = remove_repeats(read(spark, data_dir, "documents"))
    return rest.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def repaired_conversations(turns: DataFrame, known: DataFrame) -> DataFrame:
    """The faults, cheapest edits and repaired digest of every conversation that ``known`` lists in ``conv_id``;
    one without turns is an empty conversation without faults."""
    repairs = stored(plan_repairs(turns))
    digests = repaired_digests(repaired_turns(turns, repairs))
    found = repairs.join(digests, repairs["conv"].eqNullSafe(digests["conv"]), "left").drop(digests["conv"])
    ids = known.select("conv_id").distinct()
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def piece_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read(spark, data_dir, "documents"), model_file)
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return mine_phrases(read(spark, data_dir, "documents"))
