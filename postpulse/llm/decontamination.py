"""Benchmark decontamination: detect documents with exact or fuzzy matches to benchmark items."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import null_to_zero
from postpulse.llm.characters import TextNormalizer
from postpulse.llm.columns import (
    fingerprint,
    pack_rows,
    sanitize_text,
    unpack_rows,
    with_text_columns,
)
from postpulse.llm.qgram_index import MatchRule, QGramIndex
from postpulse.llm.tables import save
from postpulse.operators.frames import union_by_name
from postpulse.operators.joins import lookup_join

_MATCH_SCHEMA = "coverage DOUBLE, edits INT, start BIGINT, end BIGINT"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 2**20,
) -> DataFrame:
    """Add or replace the ``contaminated`` flag and the benchmark ``matches`` for each ``text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are matched using ``rule``,
    ignoring case, punctuation and whitespace. Each match contains the ``item_id``, ``coverage``
    (the fraction of the item's windows found), ``edits`` (their minimum edit distance), and the
    ``start`` and ``end`` of the matched span as code point offsets into the original text.

    The benchmark index is sent to the executors to avoid shuffling the documents. The benchmark
    is split into blocks of about ``block_chars`` characters, each requiring one scan of ``docs``.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate
    documents get identical results, duplicate items count once, and distinct items with the same
    text all match. An empty benchmark flags nothing, and empty ``docs`` yields an empty result.
    """
    joined_df = _with_matches(docs, benchmark, rule, block_chars)
    matches = F.coalesce("matches", F.array())
    return unpack_rows(joined_df, contaminated=F.isnotnull("matches"), matches=matches)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 2**20,
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag, preserving all columns."""
    return unpack_rows(
        _with_matches(docs, benchmark, rule, block_chars).filter("matches IS NULL")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    items_df = benchmark.select("item_id", sanitize_text("text").alias("text"))
    num_blocks = (
        1
        + items_df.agg(null_to_zero(F.sum(F.length("text") + rule.window))).first()[0]
        // block_chars
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    match_dfs = [
        _find_block_matches(docs, items_df.filter(block_id == i).distinct(), rule)
        for i in range(num_blocks)
    ]
    matches = F.sort_array(F.collect_set("match")).alias("matches")
    contaminated_df = save(
        union_by_name(*match_dfs).groupBy("fingerprint").agg(matches)
    )
    return lookup_join(
        pack_rows(docs, fingerprint("text")), contaminated_df, ["fingerprint"], "left"
    )


def _find_block_matches(
    docs: DataFrame, block_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per document and ``match`` against the items of one benchmark block."""
    items = block_df.collect()
    normalizer = TextNormalizer()
    item_ids = [item.item_id for item in items]
    index = QGramIndex([normalizer.codes(item.text)[1:-1] for item in items], rule)

    def make_matcher() -> Callable[[str], tuple]:
        normalizer = TextNormalizer()

        def find_matches(text: str) -> tuple[list[tuple]]:
            codes, keep_mask = normalizer.locate(text)
            hits = [*index.search(codes[1:-1])]
            offsets = np.flatnonzero(keep_mask[1:]) if hits else None
            coverages = [
                count / index.windows_per_passage[item_idx]
                for item_idx, count, *_ in hits
            ]
            matches = [
                (
                    item_ids[item_idx],
                    coverage,
                    edits,
                    offsets[start],
                    offsets[end - 1] + 1,
                )
                for (item_idx, _, edits, start, end), coverage in zip(hits, coverages)
            ]
            return (matches,)

        return find_matches

    id_type = block_df.schema["item_id"].dataType.simpleString()
    schema = f"matches ARRAY<STRUCT<item_id {id_type}, {_MATCH_SCHEMA}>>"
    matches_df = with_text_columns(docs.select("text"), "text", schema, make_matcher)
    return save(
        matches_df.select(fingerprint("text"), F.explode("matches").alias("match"))
    )
