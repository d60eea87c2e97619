"""Corpus jobs: functions of (spark, folder) over the tables documents, labels and benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from . import collocations, decontamination, hard_negatives, jaccard_join, language_model, license_scan, packing, personal_data, quality_rules, quality_trees, sharding, suffix_dedup, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A row's fold, from its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop each document by fixed rules and an n-gram classifier."""
    return quality_rules.filter_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out from training."""
    held_out = _fold(5) == 0
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a quarter of the ids is held out from training."""
    held_out = _fold(4) == 2
    scored = quality_trees.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, plain or with other numbers and names."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return jaccard_join.link_similar(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    names = F.array(*(F.lit(k) for k in [*personal_data.KINDS, personal_data.LEARNED]))

    def text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{personal_data.KINDS[kind]}")

    counts = [count(kind) for kind in range(len(personal_data.KINDS))]
    return found.select("doc_id", *counts, F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    left = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal bytes, 16 of them overhead per document."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.balance_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that hold together best."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector first moves on to the next of ten labels."""
    vectors = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model; a seventh of the ids is held out from training."""
    held_out = _fold(7) == 2
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents whose text is not scored as toxic; documents without id are judged by their text alone."""
    whole = documents.select("doc_id", "text", F.struct(*documents.columns).alias("_document"))
    scored = toxicity.score_toxicity(whole, _table(spark, folder, "labels"), keep=("_document",))
    return scored.where("score < 0.5").select("_document.*")


def drop_similar(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: the one with the smallest id."""
    grouped = jaccard_join.link_similar(documents, width=5, percent=80)
    extra = grouped.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)


def drop_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    leaks = decontamination.find_leaks(documents, _table(spark, folder, "benchmark")).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)


def mask_personal(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask_personal_data(documents)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of all documents with their ids."""
    return packing.pack_documents(documents)
