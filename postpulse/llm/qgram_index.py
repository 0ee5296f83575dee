"""Approximate passage search: a q-gram filter on diagonal bands, followed by banded alignment.

A window of w characters that matches with k edits shares at least w + 1 - q(k + 1) of its q-grams
with the text, all on k + 1 neighboring diagonals, so the filter is lossless. See Rasmussen,
Stoye and Myers, "Efficient q-Gram Filters for Finding All e-Matches over a Given Length" (2006).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from postpulse.llm.characters import iter_ngram_hashes

_BAND_BITS = 5
_BAND_STEP = 2**_BAND_BITS
_HITS_PER_STEP = 2**20
_ALIGNMENTS_PER_STEP = 2**13
_SPARE_SLOT_BITS = 3


@dataclass(frozen=True)
class MatchRule:
    """Defines a match: a ``window`` of a passage with at most ``error_percent`` of it edited.

    Windows start every ``stride`` characters, with a final one aligned to the end of the passage;
    a shorter passage is a single window. The filter counts ``q``-character grams, so edits are
    capped to leave at least one q-gram intact. Passages under ``shortest`` characters are too
    short to be meaningful and never match.
    """

    window: int = 64
    stride: int = 8
    error_percent: int = 10
    q: int = 7
    shortest: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.shortest <= self.window or self.stride < 1:
            raise ValueError(
                "a rule needs 0 < q <= shortest <= window and a positive stride"
            )
        if self.edits(np.array(self.window)) > _BAND_STEP:
            raise ValueError(f"a window can have at most {_BAND_STEP} edits")

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each window length."""
        return np.minimum(lengths * self.error_percent // 100, lengths // self.q - 1)

    def starts(self, length: int) -> list[int]:
        """Return the window start offsets for a passage of the given length."""
        last_start = max(length - self.window, 0)
        return (
            [*range(0, last_start, self.stride), last_start]
            if length >= self.shortest
            else []
        )


class QGramIndex:
    """A q-gram hash index over concatenated passages, given as arrays of code points."""

    def __init__(self, passages: Sequence[np.ndarray], rule: MatchRule):
        self._rule = rule
        padding = np.zeros(rule.window, np.uint32)
        self._codes = np.concatenate(
            [padding, *(part for passage in passages for part in (passage, padding))]
        )
        self._position_bits = len(self._codes).bit_length()
        lengths = np.array([len(passage) for passage in passages], np.int64)
        offsets = np.cumsum(lengths + rule.window) - lengths

        windows = [
            (i, start)
            for i, length in enumerate(lengths)
            for start in rule.starts(length)
        ]
        self._passage, starts = np.array(windows, np.int64).reshape(-1, 2).T
        self._start = offsets[self._passage] + starts
        self._length = np.minimum(lengths[self._passage], rule.window)
        self._edits = rule.edits(self._length)
        self._needed = self._length + 1 - rule.q * (self._edits + 1)
        self._overlap = int(self._edits.max(initial=0))
        self._fewest_needed = int(self._needed.min(initial=rule.window))
        self.windows_per_passage = np.bincount(self._passage, minlength=len(passages))

        positions = _concat_ranges(
            offsets, np.where(self.windows_per_passage, lengths - rule.q + 1, 0)
        )
        self._slot_bits = len(positions).bit_length() + _SPARE_SLOT_BITS
        slots = self._slots(self._codes)[positions]
        self._positions = positions[np.argsort(slots, kind="stable")]
        self._slot_sizes = np.bincount(slots, minlength=2**self._slot_bits).astype(
            np.int32
        )
        self._slot_starts = (
            np.cumsum(self._slot_sizes, dtype=np.int32) - self._slot_sizes
        )
        self._slot_is_used = self._slot_sizes > 0

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (index, matched window count, minimum edits, start, end) per matched passage.

        The span runs from the first match to the last; its start may be off by the edit count.
        """
        matches = [
            self._aligned(codes, *candidates) for candidates in self._candidates(codes)
        ]
        if not matches:
            return
        windows, edits, ends = np.concatenate(matches, axis=1)
        order = np.argsort(windows)
        passages, group_starts = np.unique(
            self._passage[windows[order]], return_index=True
        )
        for passage, group in zip(passages, np.split(order, group_starts[1:])):
            start = max((ends[group] - self._length[windows[group]]).min(), 0)
            yield passage, len(set(windows[group])), edits[group].min(), start, ends[
                group
            ].max()

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        for hashes in iter_ngram_hashes(codes, self._rule.q):
            qgram_hashes = hashes
        return (qgram_hashes >> (64 - self._slot_bits)).view(np.int64)

    def _candidates(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield windows and bands that pass the filter, in overlapping chunks to bound memory."""
        slots = self._slots(codes)
        text_positions = np.flatnonzero(self._slot_is_used.take(slots))
        slots = slots[text_positions]
        hit_counts = self._slot_sizes.take(slots)
        cumulative_hits, start = np.cumsum(hit_counts), 0
        while start < len(text_positions):
            end = cumulative_hits.searchsorted(cumulative_hits[start] + _HITS_PER_STEP)
            chunk = slice(start, end + self._rule.window + self._overlap)
            start = end
            entries = _concat_ranges(
                self._slot_starts.take(slots[chunk]), hit_counts[chunk]
            )
            hits = self._positions.take(entries)
            windows, bands = self._filter(
                np.repeat(text_positions[chunk], hit_counts[chunk]) - hits, hits
            )
            for i in range(0, len(windows), _ALIGNMENTS_PER_STEP):
                yield windows[i : i + _ALIGNMENTS_PER_STEP], bands[
                    i : i + _ALIGNMENTS_PER_STEP
                ]

    def _filter(
        self, diagonals: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and band pairs that have enough q-gram hits.

        Sorting by band and position makes each window's hits contiguous.
        """
        bits = self._position_bits
        max_offset = self._rule.window - self._rule.q
        keys = (diagonals >> _BAND_BITS << bits) + hits
        in_overlap = (diagonals & (_BAND_STEP - 1)) < self._overlap
        keys = np.concatenate([keys, keys[in_overlap] - (1 << bits)])
        keys.sort()
        end_keys = keys[self._fewest_needed - 1 :]
        start_keys = keys[: len(end_keys)]
        start_keys = start_keys[end_keys - start_keys <= max_offset]
        if not len(start_keys):
            return start_keys, start_keys

        positions = start_keys & ((1 << bits) - 1)
        first_windows = self._start.searchsorted(positions - max_offset)
        counts = self._start.searchsorted(positions, "right") - first_windows
        pairs = np.unique(
            np.repeat(start_keys - positions, counts)
            + _concat_ranges(first_windows, counts)
        )
        windows = pairs & ((1 << bits) - 1)
        bands = pairs >> bits
        low = (bands << bits) + self._start[windows]
        high = low + self._length[windows] - self._rule.q
        has_enough_hits = (
            keys.searchsorted(high, "right") - keys.searchsorted(low)
            >= self._needed[windows]
        )
        return windows[has_enough_hits], bands[has_enough_hits]

    def _aligned(
        self, codes: np.ndarray, windows: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return the window, edit distance and text end offset of candidates within the edit limit.

        The banded alignment is vectorized across all candidates and computed row by row.
        """
        band_offsets = np.arange(_BAND_STEP + self._overlap, dtype=np.int16)[:, None]
        starts = self._start[windows]
        lengths = self._length[windows]
        text_starts = starts + bands * _BAND_STEP
        positions = (
            text_starts + np.arange(self._rule.window + len(band_offsets))[:, None]
        )
        text = np.where(
            (positions >= 0) & (positions < len(codes)),
            codes.take(positions, mode="clip"),
            0,
        )

        costs = np.zeros((len(band_offsets), len(windows)), np.int16)
        for row in range(lengths.max()):
            next_costs = costs + (
                text[row : row + len(band_offsets)] != self._codes[starts + row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < lengths, next_costs, costs)
        edits = costs.min(axis=0)
        ends = np.minimum(text_starts + lengths + costs.argmin(axis=0), len(codes))
        return np.array([windows, edits, ends])[:, edits <= self._edits[windows]]


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    shifts = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return shifts + np.arange(len(shifts))
