"""Near-duplicate document detection, using min-max hashing of word shingles.

Each permutation yields two signature values, its minimum and maximum, so it needs half as many
permutations as plain MinHash. See Ji et al., "Min-Max Hash for Jaccard Similarity" (ICDM 2013).
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import bind
from postpulse.llm.columns import (
    fingerprint,
    pack_rows,
    sanitize_text,
    unpack_rows,
    with_text_columns,
)
from postpulse.llm.similar_sets import JaccardSimilarity, find_duplicate_groups
from postpulse.llm.tables import save
from postpulse.operators.joins import lookup_join

_SHINGLES_PER_STEP = 2048


class MinMaxHasher:
    """Computes signatures from the minimum and maximum shingle hash under each permutation."""

    def __init__(self, width: int, bands: int, band_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        num_permutations = (bands * band_rows + 1) // 2
        self._places = rng.integers(2**64, size=width, dtype=np.uint64) | 1
        self._factors = (
            rng.integers(2**32, size=(num_permutations, 1), dtype=np.uint32) | 1
        )
        self._mixers = rng.integers(2**64, size=(bands, band_rows), dtype=np.uint64) | 1

    def __call__(self, text: str) -> tuple[int, np.ndarray]:
        """Return the distinct shingle count and one key per band (no keys if the count is 0)."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, np.empty(0, np.int64)
        banded = self.signature(shingles)[: self._mixers.size].reshape(
            self._mixers.shape
        )
        return len(shingles), (banded * self._mixers).sum(axis=1).view(np.int64)

    def shingles(self, text: str) -> np.ndarray:
        """Return distinct 64-bit shingle hashes, each a position-weighted sum of word hashes."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(len(self._places), len(words))
        num_shingles = len(words) - width + 1
        hashes = np.sort(
            sum(
                word_hashes[i : i + num_shingles] * self._places[i]
                for i in range(width)
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima, then all maxima, so a permutation's values land in different bands."""
        hashes = (shingles >> 32).astype(np.uint32)
        minima = maxima = self._factors[:, 0] * hashes[:1]
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            permuted = self._factors * hashes[start : start + _SHINGLES_PER_STEP]
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds groups of near-duplicates among documents with ``doc_id`` and ``text`` columns.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each text becomes a set of
    ``width``-word shingles, or a single shingle if it has fewer words. Two texts are linked if the
    Jaccard similarity of their full sets is at least ``percent``, and groups are the connected
    components. Candidate pairs must match in one of the LSH ``bands``, each of ``band_rows``
    signature values; the defaults miss fewer than one in a million pairs at exactly 80%.

    A text that is null or has no words never matches. Texts are never truncated. Identical rows
    are duplicates of each other, and an id that appears with two texts can be in two groups. Null
    ids sort last. Empty input returns an empty DataFrame.
    """

    width: int = 5
    percent: int = 80
    bands: int = 36
    band_rows: int = 5
    seed: int = 0

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

        A component is identified by its lowest document id, and rows with that id are kept.
        """
        signatures, representatives = self._keepers(docs)
        joined = lookup_join(
            signatures.drop("bands"), representatives, ["fingerprint"], "left"
        )
        component_id = F.coalesce("keeper.doc_id", "doc_id")
        is_kept = F.equal_null("doc_id", component_id).alias("kept")
        return joined.select(
            "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the documents, keeping one row per group with all its columns."""
        _, representatives = self._keepers(docs)
        joined = lookup_join(
            pack_rows(docs, fingerprint("text")),
            representatives,
            ["fingerprint"],
            "left",
        )
        representative_docs = joined.filter(
            "fingerprint = keeper.fingerprint AND row.doc_id <=> keeper.doc_id"
        )
        unique_docs = joined.filter("keeper IS NULL")
        return unpack_rows(
            unique_docs.unionByName(representative_docs.dropDuplicates(["fingerprint"]))
        )

    def shingles(self, text: Column) -> Column:
        """Return the distinct shingles as strings. Matches are verified on these, not on hashes."""

        def build_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.width + 1, F.lit(1))
            )
            return F.transform(
                starts, lambda i: F.array_join(F.slice(words, i, self.width), " ")
            )

        lowercased = F.translate(
            sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
        )
        words = F.regexp_extract_all(lowercased, F.lit(r"[^\x20\x09-\x0D]+"), 0)
        return F.array_distinct(bind(words, build_shingles))

    def _keepers(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the signatures and each duplicated fingerprint's representative (``keeper``)."""
        texts = docs.select("doc_id", fingerprint("text"), "text")
        schema = "n_shingles BIGINT, bands ARRAY<BIGINT>"
        hasher_factory = partial(
            MinMaxHasher, self.width, self.bands, self.band_rows, self.seed
        )
        signatures = save(
            with_text_columns(texts, "text", schema, hasher_factory).drop("text")
        )
        distinct_signatures = (
            signatures.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.first("bands").alias("bands"), F.count("*").alias("copies"))
        )
        groups = find_duplicate_groups(
            distinct_signatures, texts, JaccardSimilarity(self.shingles, self.percent)
        )
        first_doc = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
        )
        members = lookup_join(signatures.drop("bands"), groups, ["fingerprint"])
        representatives = save(members.groupBy("group").agg(first_doc.alias("keeper")))
        return signatures, save(
            lookup_join(groups, representatives, ["group"]).drop("group")
        )
