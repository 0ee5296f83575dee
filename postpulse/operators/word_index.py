"""Token lookups against a table keyed by word, such as a lexicon."""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from postpulse.functions.expressions import ColumnOrName
from postpulse.operators.frames import compute_once
from postpulse.operators.joins import lookup_join, estimate_table_bytes
from postpulse.session import INLINE_BYTES
from postpulse.sources.workspace import materialize

_BUCKETS_PER_WORD = 2


class WordIndex:
    """A lookup table that maps each unique ``word`` to an ``entry`` of any type.

    A small table is inlined in the query plan as a literal. Lookups then need no shuffle or state,
    so they also work on streams. Spark map lookups are linear scans, so the literal is an array of
    small maps bucketed by the word's hash. A larger table stays distributed and is joined instead.
    Null words, null entries and duplicate words raise ``ValueError``.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self.is_inline = estimate_table_bytes(table) <= INLINE_BYTES.of(
            table.sparkSession
        )
        if self.is_inline:
            self._buckets, self._bucket_count = _build_hash_buckets(table)
        else:
            is_invalid = (F.count("*") > 1) | (F.count("entry") == 0) | F.isnull("word")
            words = table.groupBy("word").agg(is_invalid.alias("is_faulty"))
            for row in words.filter("is_faulty").take(1):
                _raise_invalid_word(row.word)

    def known_words(self, words: ColumnOrName) -> Column:
        """Return the words found in the index as (at, word, entry) structs, in input order."""
        if not self.is_inline:
            raise ValueError(
                f"the word table exceeds {INLINE_BYTES.key}, so it has to be joined to a batch; "
                "to use it on a stream, hand it to a job as a step of streaming.intake"
            )

        def lookup_word(word: Column, position: Column) -> Column:
            bucket = F.get(
                self._buckets, F.pmod(F.hash(word), F.lit(self._bucket_count))
            )
            entry = F.try_element_at(bucket, word)
            match = F.struct(
                position.alias("at"), word.alias("word"), entry.alias("entry")
            )
            return F.when(F.isnotnull(entry), match)

        return F.filter(F.transform(words, lookup_word), F.isnotnull)

    def with_known(
        self, df: DataFrame, words: ColumnOrName, output_col: str = "known"
    ) -> DataFrame:
        """Add an array's ``known_words`` as a column, falling back to a join for large tables."""
        if self.is_inline or df.isStreaming:
            return compute_once(df, output_col, self.known_words(words))
        # Materialize the row IDs first so that task retries cannot reassign them.
        indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        occurrences = indexed.select("_row", F.posexplode(words).alias("at", "word"))
        matches = (
            lookup_join(occurrences, self._table, ["word"])
            .groupBy("_row")
            .agg(
                F.sort_array(F.collect_list(F.struct("at", "word", "entry"))).alias(
                    "_found"
                )
            )
        )
        joined = indexed.join(matches, "_row", "left")
        return joined.withColumn(output_col, F.coalesce("_found", F.array())).drop(
            "_row", "_found"
        )


def _raise_invalid_word(word: str | None) -> None:
    raise ValueError(
        f"the word {word!r} is null, listed twice, or has missing or invalid values"
    )


def _build_hash_buckets(table: DataFrame) -> tuple[Column, int]:
    """Return the table as a literal array of maps, along with the bucket count.

    The array is serialized as a single JSON document, which the optimizer parses once per query.
    """
    rows = table.select(F.hash("word"), "word", F.to_json("entry")).collect()
    num_buckets = len(rows) * _BUCKETS_PER_WORD + 1
    buckets: dict[int, dict[str, object]] = defaultdict(dict)
    for word_hash, word, entry in rows:
        if word is None or entry is None or word in buckets[word_hash % num_buckets]:
            _raise_invalid_word(word)
        buckets[word_hash % num_buckets][word] = json.loads(entry)
    buckets_json = json.dumps(
        [buckets.get(i) for i in range(num_buckets)], separators=(",", ":")
    )
    bucket_type = MapType(StringType(), table.schema["entry"].dataType)
    return F.from_json(F.lit(buckets_json), ArrayType(bucket_type)), num_buckets
