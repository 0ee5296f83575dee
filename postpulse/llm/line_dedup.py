"""Corpus-wide exact and near-duplicate line removal, using MinHash over character shingles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import bind, null_to_zero
from postpulse.llm.columns import fingerprint, pack_rows, sanitize_text, unpack_rows
from postpulse.llm.similar_sets import (
    JaccardSimilarity,
    find_verified_groups,
    assign_node_ids,
    find_shared_buckets,
)
from postpulse.llm.tables import save
from postpulse.operators.frames import compute_once
from postpulse.operators.joins import lookup_join
from postpulse.session import SHUFFLE_PARTITIONS, session_settings

_WHITESPACE = " \t\x0b\x0c\r"
_BYTES_PER_CHAR = 4
_BANDS_PER_PART = 2

_FAST_HASH_MAP_BITS_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_PARTITION_COUNT_KEYS = (
    SHUFFLE_PARTITIONS,
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Computing a signature updates a group's minima for each shingle, which is cheapest if they are
# stored in one row. Spark's row-based fast hash map has a single memory page and each line takes
# a kilobyte, so lines are processed in small partitions that each get a fresh map.
_PARTITIONS_PER_TASK = 4
_SIGNATURE_CONF = {
    _FAST_HASH_MAP_BITS_KEY: 18,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}
# Counting buckets adds a group for nearly every row. The vectorized hash map holds more groups.
_BUCKETING_CONF = {
    _FAST_HASH_MAP_BITS_KEY: 19,
    "spark.sql.codegen.aggregate.map.vectorized.enable": True,
}
# Hashes rarely repeat, so Parquet would build a dictionary only to discard it.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": False}


@dataclass(frozen=True)
class FuzzyLineDeduplicator:
    """Deduplicates similar lines across documents with ``doc_id`` and ``text`` columns.

    Each line is trimmed, lowercased and split into a set of ``width``-character shingles; a
    shorter line is a single shingle. Lines that match in any of the LSH ``bands``, each of
    ``band_rows`` MinHash values, are linked if their exact Jaccard similarity is at least
    ``percent``. The defaults give at least 99.9% recall for pairs at exactly 80% similarity. A
    distributed union-find groups the linked lines, and each group keeps the first line from its
    lowest document id.
    """

    width: int = 8
    percent: int = 80
    bands: int = 16
    band_rows: int = 4

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return every row with the duplicate lines removed from its ``text``.

        Adds or replaces ``n_lines`` (before removal), ``n_removed`` and ``removed_lines``
        (zero-based line numbers). Blank lines are always kept, and retained lines keep their
        content and order. A null text stays null and has no lines, and a text that loses every
        line becomes empty. Lines are never truncated. Rows with the same id and text count as one
        document and get identical results; different texts with the same id are ordered by hash,
        and null ids sort last. Empty input returns an empty DataFrame.
        """
        lines = explode_lines(docs)
        nodes = _assign_node_ids_coalesced(self.signed(lines))
        with session_settings(
            docs.sparkSession, _BUCKETING_CONF | _NO_DICTIONARY_ENCODING
        ):
            bucket_members = find_shared_buckets(nodes)
        candidates = _find_candidates(nodes, bucket_members)
        occurrences = _find_occurrences(lines, candidates)
        similarity = JaccardSimilarity(
            self.shingles,
            self.percent,
            has_rare_shingles=False,
            with_repeats=self._codes,
        )
        groups = find_verified_groups(
            candidates, bucket_members, occurrences.filter("id IS NOT NULL"), similarity
        )

        locations = occurrences.select("fingerprint", "place")
        duplicates = save(
            lookup_join(locations, groups, ["fingerprint"]).select("group", "place")
        )
        first_locations = save(
            duplicates.groupBy("group").agg(F.min("place").alias("first"))
        )
        lines_to_remove = (
            lookup_join(duplicates, first_locations, ["group"])
            .filter("place <> first")
            .select("place.*")
        )
        removed = F.sort_array(F.collect_set("line_no")).alias("removed")
        removals = save(lines_to_remove.groupBy("document").agg(removed))
        return _rebuild_documents(
            lookup_join(
                pack_rows(docs, _document_key()), removals, ["document"], "left"
            )
        )

    def signed(self, lines: DataFrame) -> DataFrame:
        """Compute the LSH ``bands`` and number of ``copies`` for each line ``fingerprint``.

        Identical lines are deduplicated first. Their shingles are then exploded and aggregated
        within the same stage, so all hashing runs in generated code and no shingle is shuffled.

        Each shingle is hashed once, as in Li et al., "One Permutation Hashing" (2012). The low
        bits assign it to one part of the signature, and it only affects that part's minima, each
        of which is taken with different high bits flipped. An empty part has null bands.
        """
        distinct_lines = (
            lines.select("fingerprint.*", "text")
            .groupBy("high", "low")
            .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
            .select(
                "high",
                "low",
                "copies",
                _encode_fixed_width(F.col("text")).alias("line"),
            )
        )
        line, shingle_hash = F.col("line"), F.col("code")
        shingle_starts = distinct_lines.select(
            "*", F.explode(self._starts(line)).alias("start")
        )

        num_parts = -(-self.bands // _BANDS_PER_PART)
        min_hashes = _minhash_aggs(_BANDS_PER_PART * self.band_rows)
        band_keys = {
            f"band_{band}": F.xxhash64(F.lit(band), *min_hashes[band::_BANDS_PER_PART])
            for band in range(_BANDS_PER_PART)
        }
        bands = [
            F.expr(f"max({name}) FILTER (WHERE part = {part})")
            for part in range(num_parts)
            for name in band_keys
        ]
        # Unlike pmod, masking the sign does not branch on a bit that is random for every shingle.
        part_index = shingle_hash.bitwiseAND(2**63 - 1) % num_parts
        return (
            shingle_starts.withColumn("code", self._shingle(line, F.col("start")))
            # Group by part first: as the last key, it would cluster entries in consecutive slots
            # and push them out of the fast hash map.
            .groupBy(part_index.alias("part"), "high", "low", "copies")
            .agg(*(key.alias(name) for name, key in band_keys.items()))
            .groupBy("high", "low", "copies")
            .agg(F.array(*bands).alias("bands"))
            .select(F.struct("high", "low").alias("fingerprint"), "bands", "copies")
        )

    def shingles(self, text: Column) -> Column:
        """Return all distinct shingles of a line as 64-bit hashes."""
        return F.array_distinct(self._codes(text))

    def _codes(self, text: Column) -> Column:
        def hash_shingles(line: Column) -> Column:
            return F.transform(
                self._starts(line), lambda start: self._shingle(line, start)
            )

        return bind(_encode_fixed_width(text), hash_shingles)

    def _starts(self, line: Column) -> Column:
        last_start = F.greatest(
            F.length(line) - self.width * _BYTES_PER_CHAR + 1, F.lit(1)
        )
        return F.sequence(F.lit(1), last_start, F.lit(_BYTES_PER_CHAR))

    def _shingle(self, line: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(line, start, self.width * _BYTES_PER_CHAR))


def explode_lines(docs: DataFrame) -> DataFrame:
    """Return the location (``place``), ``text`` and ``fingerprint`` of every non-blank line."""
    # Project the key first. In the same select as the generator, the document hash would be
    # recomputed for every line.
    keyed = docs.select(_document_key(), "text")
    return (
        keyed.select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
        )
        .filter(F.ltrim("text", F.lit(_WHITESPACE)) != "")
        .select(
            F.struct("document", "line_no").alias("place"), "text", fingerprint("text")
        )
    )


def _document_key() -> Column:
    id_is_null = F.isnull("doc_id").alias("unnamed")
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(id_is_null, "doc_id", text_hash).alias("document")


def _minhash_aggs(num_hashes: int) -> list[Column]:
    """Build aggregates for the minimum ``code`` under ``num_hashes`` evenly spaced XOR masks.

    If ``num_hashes`` is a power of two, the masks flip only the high bits, which split the hashes
    into that many bins. Each minimum then lies in the first non-empty bin in its mask's order, so
    a hash only needs to be compared with the minimum of its own bin.
    """
    masks = [2**64 * i // num_hashes - 2**63 for i in range(num_hashes)]
    if num_hashes.bit_count() > 1:
        return [F.min(F.col("code").bitwiseXOR(mask)) for mask in masks]
    bin_expr = f"shiftrightunsigned(code, {65 - num_hashes.bit_length()})"
    bin_minima = [
        F.expr(f"min(code) FILTER (WHERE {bin_expr} = {i})") for i in range(num_hashes)
    ]
    return [
        F.coalesce(*(bin_minima[i ^ step] for step in range(num_hashes))).bitwiseXOR(
            mask
        )
        for i, mask in enumerate(masks)
    ]


def _assign_node_ids_coalesced(signatures: DataFrame) -> DataFrame:
    """Run ``assign_node_ids`` on smaller shuffle partitions, coalesced to the usual task count."""
    spark = signatures.sparkSession
    num_tasks = max(int(spark.conf.get(key) or 1) for key in _PARTITION_COUNT_KEYS)
    partition_conf = dict.fromkeys(
        _PARTITION_COUNT_KEYS, num_tasks * _PARTITIONS_PER_TASK
    )
    with session_settings(
        spark, _SIGNATURE_CONF | _NO_DICTIONARY_ENCODING | partition_conf
    ):
        return assign_node_ids(signatures.coalesce(num_tasks))


def _find_candidates(nodes: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Return nodes that have exact duplicates or share a bucket. No others can be in a group."""
    colliding_ids = (
        bucket_members.select("id").distinct().withColumn("shares_bucket", F.lit(True))
    )
    flagged = nodes.drop("bands").join(colliding_ids, "id", "left")
    return save(flagged.filter("copies > 1 OR shares_bucket"))


def _find_occurrences(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Locate every candidate occurrence, keeping ``id`` and ``text`` only for those to compare."""
    id_to_compare = F.when(F.col("shares_bucket"), F.col("id")).alias("id")
    candidate_keys = candidates.select("fingerprint.*", id_to_compare)
    occurrences = lookup_join(
        lines.select("fingerprint.*", "place", "text"), candidate_keys, ["high", "low"]
    )
    text = F.when(F.isnotnull("id"), F.col("text")).alias("text")
    return save(
        occurrences.select(
            F.struct("high", "low").alias("fingerprint"), "place", "id", text
        )
    )


def _encode_fixed_width(text: Column) -> Column:
    """Normalize a line and encode it as UTF-32. UTF-8 needs a scan from the start per shingle."""
    line = F.ltrim(sanitize_text(text), F.lit(_WHITESPACE))
    # rtrim scans the whole line, so only apply it to lines with trailing whitespace.
    has_trailing_space = F.contains(
        F.lit(_WHITESPACE.encode()), F.substring(text.cast("binary"), -1, 1)
    )
    trimmed = F.when(has_trailing_space, F.rtrim(line, F.lit(_WHITESPACE))).otherwise(
        line
    )
    return F.encode(F.lower(trimmed), "UTF-32")


def _rebuild_documents(packed_docs: DataFrame) -> DataFrame:
    text = F.col("row.text")
    lines = F.col("lines")
    removed = F.col("removed")
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: lines[i]), "\n"
    )
    return unpack_rows(
        compute_once(packed_docs, "lines", F.split(text, "\n")),
        text=F.when(F.isnull(removed), text).otherwise(deduplicated_text),
        n_lines=null_to_zero(F.array_size(lines)).cast("long"),
        n_removed=null_to_zero(F.array_size(removed)).cast("long"),
        removed_lines=F.coalesce(removed, F.array()),
    )
