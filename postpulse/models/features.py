"""Text preprocessing and feature extraction shared by the trained models."""

import math

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.phrases import NEGATORS
from postpulse.functions.text import (
    HASH_MARK,
    LINK_PATTERN,
    MENTION_PATTERN,
    REPOST_MARK_PATTERN,
    WHITESPACE_CHARS,
    WORD_CHARS,
)
from postpulse.operators.frames import coalesce_by_cores
from postpulse.operators.joins import estimate_row_bytes
from postpulse.session import EXAMPLE_BYTES_PER_TASK

TERMS_COLUMN = "_terms"
FEATURES_COLUMN = "_features"

# Spark ML estimators require a maxIter. With this value, only their tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1

# Contractions have no apostrophes because text cleaning strips them.
_NEGATIONS = (*NEGATORS, "cant", "didnt", "doesnt", "dont", "isnt", "wasnt", "wont")


def _build_terms_sql() -> str:
    """Build cleaning, tokenization and negation marking as SQL so they are saved with the model."""
    cleaned = "coalesce(text, '')"
    for pattern in (
        LINK_PATTERN,
        MENTION_PATTERN,
        HASH_MARK,
        REPOST_MARK_PATTERN,
        f"[^{WORD_CHARS}{WHITESPACE_CHARS}]",
    ):
        cleaned = f"regexp_replace({cleaned}, r'{pattern}', '')"
    is_negated = " OR ".join(
        f"get(_tokens, at - {offset}) IN {_NEGATIONS}" for offset in (1, 2)
    )
    return f"""
        SELECT *, transform(_tokens, (word, at) -> IF({is_negated}, 'not ' || word, word)) {TERMS_COLUMN}
        FROM (SELECT *, regexp_extract_all(lower({cleaned}), r'[^{WHITESPACE_CHARS}]+', 0) AS _tokens
              FROM __THIS__)"""


def build_text_stages(num_features: int = 2**17) -> list[Transformer]:
    """Build the pipeline stages that turn raw ``text`` into a binary term vector.

    A word up to two tokens after a negation becomes a separate, negated term. Terms are hashed, so
    there is no vocabulary to collect and model size does not depend on the data. Only built-in
    Spark stages are used, so a saved model loads without this library.
    """
    return [
        SQLTransformer(statement=_build_terms_sql()),
        HashingTF(
            inputCol=TERMS_COLUMN,
            outputCol=FEATURES_COLUMN,
            numFeatures=num_features,
            binary=True,
        ),
    ]


def partition_for_caching(examples: DataFrame) -> DataFrame:
    """Apply ``coalesce_by_cores``, or repartition if a partition would be too large to cache.

    Feature vectors are many times larger than their source files, so input split sizes are a poor
    estimate. Measuring the partition sizes costs one extra pass over the examples.
    """
    spark = examples.sparkSession
    coalesced = coalesce_by_cores(examples)
    row_sizes = coalesced.select(
        F.spark_partition_id().alias("task"),
        estimate_row_bytes(coalesced).alias("size"),
    )
    partition_sizes = row_sizes.groupBy("task").agg(F.sum("size").alias("size"))
    total_bytes, max_partition_bytes = partition_sizes.agg(
        F.sum("size"), F.max("size")
    ).first()
    byte_limit = EXAMPLE_BYTES_PER_TASK.of(spark)
    if not total_bytes or max_partition_bytes <= byte_limit:
        return coalesced
    num_partitions = max(
        math.ceil(total_bytes / byte_limit), spark.sparkContext.defaultParallelism
    )
    # Row order after a shuffle is nondeterministic, so sort to keep seeded sampling reproducible.
    return examples.repartition(num_partitions).sortWithinPartitions(
        F.xxhash64(*examples.columns)
    )
