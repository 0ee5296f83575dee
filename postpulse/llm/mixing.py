"""Mixing of data sources to target weights, using weighted fair queueing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, null_to_zero
from postpulse.llm.columns import pack_rows, unpack_rows
from postpulse.llm.shuffling import attach_outcomes, shuffle_within_strata
from postpulse.llm.tables import save
from postpulse.operators.joins import lookup_join
from postpulse.operators.ordering import (
    preceding_rows_window,
    partition_by_range,
    number_rows,
)
from postpulse.sources.workspace import checkpoint

_SELECTION_ORDER = ("finish", "draw", "key", "copy")


def count_words(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return null_to_zero(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def build_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``cycle`` weights round-robin to the sources, sorted by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = F.pmod(F.col("position") - 1, len(cycle)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """Samples a training mix from documents with ``doc_id``, ``text`` and ``source`` columns.

    ``weights`` has a ``weight`` per ``source``. The budget is ``budget_share`` times the corpus
    word count. It is allocated by weight, but each source is capped at ``max_epochs`` passes, and
    any allocation that a small source cannot fill is redistributed to the others.

    Each source is a queue of its shuffled documents, repeated ``max_epochs`` times. An entry's
    virtual finish time is the cumulative word count of its queue, including the entry, divided by
    the source's target. All entries are range-sorted by that time and selected until the next one
    would exceed the budget. Documents are never split, so a source can fall short of its target
    by less than one document, and the remainder goes to the other sources.

    A null source is treated as a separate source. Sources without a positive weight and texts
    that are null or have no words are never selected; multiple weights for a source are summed.
    Duplicate rows and rows with a duplicate or null id count as separate documents. Ties in
    finish time are broken randomly. The result depends on the seed but not on the partitioning.
    Empty input returns an empty DataFrame.
    """

    weights: DataFrame
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or self.budget_share < 0:
            raise ValueError(
                "a mixture needs at least one epoch and a budget that is not negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each document, without shuffling any text.

        The columns are ``doc_id``, its ``size`` in words, the ``source_size`` and ``target`` of
        its source, the number of words ``taken``, the number of ``copies``, and ``source``.
        """
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._serve(docs).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "key.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, one row per selected copy."""
        copies = self._serve(docs).select(
            "key", F.col("copies").cast("int").alias("outcome")
        )
        with_counts = attach_outcomes(pack_rows(docs, _document_key()), copies)
        return unpack_rows(
            with_counts.select("row", F.explode(F.array_repeat(F.lit(0), "outcome")))
        )

    def _serve(self, docs: DataFrame) -> DataFrame:
        word_count = count_words("text").alias("size")
        doc_sizes = save(
            docs.select(
                _document_key(), F.struct("source").alias("stratum"), word_count
            )
        )
        targets, budget = self._targets(doc_sizes)
        shuffled = lookup_join(
            shuffle_within_strata(doc_sizes, self.seed), targets, ["stratum"]
        )

        cumulative_words = (
            F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size")
        )
        doc_columns = ["key", "copy", "size", "source_size", "target"]
        entries = shuffled.withColumn(
            "epoch", F.explode(F.lit(list(range(self.max_epochs))))
        )
        finish_time = F.coalesce(
            F.try_divide(cumulative_words, "target"), F.lit(float("inf"))
        ).alias("finish")
        queue = _apply_budget(entries.select(*doc_columns, "draw", finish_time), budget)
        is_selected = F.col("served") & (F.col("size") > 0) & (F.col("target") > 0)
        return queue.groupBy(doc_columns).agg(F.count_if(is_selected).alias("copies"))

    def _targets(self, doc_sizes: DataFrame) -> tuple[DataFrame, float]:
        """Return the per-source word targets and the total budget.

        Uses water-filling: the words per unit of weight increase until the budget is allocated.
        """
        weight = F.col("weight")
        source_size = F.col("source_size")
        weights = (
            self.weights.filter((weight > 0) & ~F.isnan(weight))
            .groupBy(F.struct("source").alias("stratum"))
            .agg(F.sum(weight.cast("double")).alias("weight"))
        )
        source_sizes = doc_sizes.groupBy("stratum").agg(
            F.sum("size").alias("source_size")
        )
        sources = save(
            source_sizes.join(weights, "stratum", "left").fillna({"weight": 0.0})
        )
        budget = (
            self.budget_share * sources.agg(null_to_zero(F.sum(source_size))).first()[0]
        )

        capacity = source_size * self.max_epochs
        words_per_weight = 0.0
        while True:
            is_capped = capacity <= weight * words_per_weight
            capped_words, uncapped_weight = sources.agg(
                null_to_zero(F.sum(F.when(is_capped, capacity))),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if (
                not uncapped_weight
                or (budget - capped_words) / uncapped_weight <= words_per_weight
            ):
                break
            words_per_weight = (budget - capped_words) / uncapped_weight
        target = F.least(capacity.cast("double"), weight * words_per_weight).alias(
            "target"
        )
        return sources.select("stratum", source_size, target), budget


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def _apply_budget(entries: DataFrame, budget: float) -> DataFrame:
    """Flag the entries that fit within the budget as ``served``.

    Only the range partition containing the cutoff is sorted. The broadcast table has just one row
    per partition.
    """
    queue = checkpoint(partition_by_range(entries, _SELECTION_ORDER))
    range_totals = queue.groupBy("range_no").agg(F.sum("size").alias("range_size"))
    remaining = budget - null_to_zero(
        F.sum("range_size").over(preceding_rows_window([], ["range_no"]))
    )
    with_budget = queue.join(
        F.broadcast(range_totals.withColumn("left", remaining)), "range_no"
    )

    range_fits = F.col("range_size") <= F.col("left")
    is_boundary = (F.col("left") >= 0) & ~range_fits
    running_total = F.col("size") + null_to_zero(
        F.sum("size").over(preceding_rows_window(["range_no"], _SELECTION_ORDER))
    )
    boundary_entries = with_budget.filter(is_boundary).withColumn(
        "served", running_total <= F.col("left")
    )
    return (
        with_budget.filter(~is_boundary)
        .withColumn("served", range_fits)
        .unionByName(boundary_entries)
    )
