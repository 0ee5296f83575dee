"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages but
the last preserve the input columns, regardless of column names or null values. Empty input produces
empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.columns import pack_rows, unpack_rows
from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.language_id import fit_language_model, identify_languages
from postpulse.llm.mixing import Mixture, build_cyclic_weights
from postpulse.llm.near_dedup import NearDuplicateDetector
from postpulse.llm.queries import SHARDS, SOURCE_WEIGHTS
from postpulse.llm.sharding import assign_shards
from postpulse.llm.tables import read_table, read_texts, save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    A document can be kept even if its own ``lang`` is missing. If no document has a ``lang``, all
    texts containing letters are kept. Duplicate rows are either all kept or all dropped.
    """
    identified_df = identify_languages(
        pack_rows(docs, F.col("text")), fit_language_model(docs)
    )
    return unpack_rows(identified_df.filter("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Exact duplicate rows are also deduplicated. Texts with no words are always kept.
    """
    return NearDuplicateDetector().drop(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text quotes the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 5, 2, 1, repeating each row at most three times.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    sampled independently.
    """
    return Mixture(build_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique ``slot`` within a ``shard``.

    Every shard has the same mixture.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, saving each output to the shared directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
