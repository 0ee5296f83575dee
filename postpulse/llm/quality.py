"""Compression-based text quality scoring, using dictionaries trained on good and bad text."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.columns import with_text_columns
from postpulse.llm.training import (
    filter_binary_labels,
    sample_by_class,
    fit_logistic,
    sigmoid,
)

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1024
_DICTIONARY_BYTES = 2**16
_TRAINING_CHUNKS_PER_TEXT = 4
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for bad and good text, with logistic calibration coefficients."""

    bad: bytes
    good: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def comparer(self) -> Callable[[str], tuple[float, float]]:
        """Return a function that measures the bytes the good dictionary saves over the bad one.

        It returns the savings normalized by the raw size and by the combined compressed sizes. The
        latter preserves the signal for highly repetitive texts, which either dictionary compresses
        to almost nothing.
        """
        compressors = [_build_compressor(self.bad), _build_compressor(self.good)]

        def compute_savings(text: str) -> tuple[float, float]:
            chunks = _pieces(text)
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            )
            return (bad_size - good_size) / max(sum(map(len, chunks)), 1), (
                bad_size - good_size
            ) / max(bad_size + good_size, 1)

        return compute_savings


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_per_class: int = 2000, seed: int = 0
) -> QualityModel:
    """Fit a model on documents whose ``doc_id`` has ``label`` 1 (good) or 0 (bad) in ``labels``.

    At most ``sample_per_class`` documents per label are used. Two thirds of them each contribute
    up to four chunks to their label's dictionary, and the full texts of the rest are held out to
    calibrate the score. Other labels, including null, are ignored. With no labels, every text
    scores 0.5.
    """
    sample = sample_by_class(
        docs, filter_binary_labels(labels), "doc_id", sample_per_class, seed
    )
    is_calibration = F.col("position") % _CALIBRATION_STRIDE == 2

    def sample_chunks(text: str) -> tuple[list[bytes]]:
        chunks = _pieces(text)
        return (chunks[:: 1 + max(len(chunks) - 1, 0) // _TRAINING_CHUNKS_PER_TEXT],)

    training_docs = sample.filter(~is_calibration)
    chunked = with_text_columns(
        training_docs, "text", "pieces ARRAY<BINARY>", lambda: sample_chunks
    )
    chunks_by_label: tuple[list[bytes], list[bytes]] = ([], [])
    for label, _, doc_chunks in sorted(
        chunked.select("label", "position", "pieces").collect()
    ):
        chunks_by_label[label].extend(map(bytes, doc_chunks))
    model = QualityModel(*map(_train_dictionary, chunks_by_label))

    schema = "of_raw DOUBLE, of_packed DOUBLE"
    savings = with_text_columns(
        sample.filter(is_calibration), "text", schema, model.comparer
    )
    rows = sorted(savings.select("label", "weight", "of_raw", "of_packed").collect())
    matrix = np.array(rows, float).reshape(-1, 4)
    slopes, intercept = fit_logistic(
        matrix[:, 2:], matrix[:, 0], matrix[:, 1], penalty=1e-4
    )
    return replace(model, slopes=tuple(slopes), intercept=intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a ``text`` is good.

    A null text is treated as empty and scores like a text that both dictionaries compress equally
    well. Texts are never truncated and rows are scored independently without a shuffle, so
    duplicate rows get identical scores. Empty input returns an empty DataFrame.
    """

    def build_scorer() -> Callable[[str], tuple[float]]:
        compute_savings = model.comparer()
        return lambda text: (
            sigmoid(np.dot(compute_savings(text), model.slopes) + model.intercept),
        )

    return with_text_columns(docs, "text", "score DOUBLE", build_scorer)


def _pieces(text: str) -> list[bytes]:
    """Split a text into byte chunks of roughly equal size.

    In one long frame, back-references to the text itself would outweigh the dictionary.
    """
    data = text.encode()
    num_chunks = max(round(len(data) / _CHUNK_BYTES), 1)
    chunk_size = len(data) // num_chunks + 1
    return [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]


def _train_dictionary(pieces: list[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw content if there is too little to train on."""
    content = b"".join(pieces)
    if len(content) <= _DICTIONARY_BYTES // 4:
        return content
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, pieces, k=64, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
