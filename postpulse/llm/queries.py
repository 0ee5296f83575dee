"""Predefined jobs, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontamination import flag_contamination
from postpulse.llm.embedding_dedup import find_embedding_components
from postpulse.llm.html_extraction import extract_main_text
from postpulse.llm.language_id import fit_language_model, identify_languages
from postpulse.llm.line_dedup import FuzzyLineDeduplicator
from postpulse.llm.mixing import Mixture, build_cyclic_weights
from postpulse.llm.near_dedup import NearDuplicateDetector
from postpulse.llm.quality import fit_quality_model, score_quality
from postpulse.llm.sharding import assign_shards
from postpulse.llm.tables import read_table, read_texts
from postpulse.llm.toxicity import fit_toxicity_model, score_toxicity

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, stratified by source."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    law_col = F.lit("rows").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "source",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample per document, with cyclic source weights 5, 2, 1 and up to 3 epochs."""
    docs = read_texts(spark, data_dir)
    return Mixture(build_cyclic_weights(docs, SOURCE_WEIGHTS)).plan(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their four-word shingles."""
    return NearDuplicateDetector(width=4).components(read_texts(spark, data_dir))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return FuzzyLineDeduplicator().drop(
        read_texts(spark, data_dir).select("doc_id", "text")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_texts(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_texts(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity (toxic if >= 0.3), holding out a quarter from training."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    labels = _labels(spark, data_dir, "toxic")
    model = fit_toxicity_model(docs.filter(~held_out), labels.filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality (good if >= 0.5), holding out a third from training."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, _labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, with the matched items and their positions."""
    docs = read_texts(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    n_items = F.size("matches").cast("long").alias("n_items")
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", n_items, "matches"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings: those with the same label and cosine similarity >= 0.98."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def _in_fold(fold: int, of: int) -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(fold))


def _labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
