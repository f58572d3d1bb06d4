"""The corpus operators applied to the tables of a data folder.

Each job takes the session and the folder, reads whole tables and returns its
full result with compact columns: digests and counts in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlane.llm import (
    decontamination,
    language_id,
    line_dedup,
    outlier_rules,
    page_text,
    perspectives,
    sharding,
    simhash_dedup,
    source_mix,
    vector_codes,
)
from leadlane.llm.common import scratch_table
from leadlane.sources.tables import read_table

SHARDS = {"regions": 2, "racks": 4, "shards": 5}
SOURCE_WEIGHTS = (1, 2, 3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, with the evidence."""
    docs = read_table(spark, data_dir, "documents")
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents that the language model doesn't learn from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from the documents not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out())
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each participant, with the ranges that the loss counts."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """(source, weight) with weights 1, 2, 3, repeating over the sources by code point, null last."""
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return sources.select("source", F.get(weights, (place % len(SOURCE_WEIGHTS)).cast("int")).alias("weight"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    mixed = source_mix.mix_sources(docs, cyclic_weights(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "source", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = page_text.extract_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = line_dedup.drop_shared_lines(docs)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one shard more."""
    docs = read_table(spark, data_dir, "documents")
    tree = sharding.even_tree(**SHARDS)
    key = sharding.placement_key()
    text = F.coalesce("text", F.lit(""))
    digests = docs.select(
        "doc_id",
        F.when(F.col("doc_id").isNull(), F.col("text")).alias("text"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(key, sharding.add_shard(tree))["shard"].alias("grown_shard"),
    )
    return sharding.assign_shards(digests, tree).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, what it loses, and what its label's embeddings lose together."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors)
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    digest = F.lit(codebooks.digest if codebooks else None).cast("string")
    coded = scratch_table(coded.withColumn("code", F.array_join(digits, "")), "codes")
    return vector_codes.add_group_error(coded, "label").select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"), "label"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it is usual for its language and source."""
    docs = read_table(spark, data_dir, "documents")
    counted = outlier_rules.add_statistics(docs).select("doc_id", "lang", "source", *outlier_rules.STATISTICS)
    return outlier_rules.judge_documents(counted).drop("lang", "source")


# Stages of the corpus pipeline: each takes the documents that the stage before kept.


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; documents in no language go.

    If no document has a language to learn from, all stay as they are.
    """
    model = language_id.fit_language_model(docs.where(~is_held_out()))
    if not model.labels:
        return docs
    found = language_id.identify_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def keep_clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return source_mix.apply_mix(docs, source_mix.mix_sources(docs, cyclic_weights(docs)))


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a shard, with its slot there."""
    return sharding.assign_shards(docs, sharding.even_tree(**SHARDS))
