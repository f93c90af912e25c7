"""A counting quotient filter (Pandey et al., 2017), built and read with vectorized array operations."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import is_run_start, lengths_to_offsets, concat_ranges

_HEADER = "<BBQ"
_MAX_LOAD = 0.9


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints.

    A fingerprint's high bits (the quotient) select its home slot, and only its low bits (the remainder) are stored.
    Remainders with the same quotient form a sorted run that starts at the home slot or the next free slot after it.
    Counts above one are encoded as digits in the slots following the remainder, so a fingerprint that occurs a billion
    times needs only a few slots.

    Attributes:
        occupied: Whether the slot is the home slot of any fingerprint.
        run_ends: Whether the slot holds the last remainder of a run. The n-th run belongs to the n-th occupied slot.
        is_digit: Whether the slot holds a counter digit.
    """

    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, n_bits: int
    ) -> CountingQuotientFilter:
        """Build a filter from one or more distinct, ascending fingerprints of width ``n_bits`` and their counts."""
        quotient_bits = min(int(len(fingerprints) / _MAX_LOAD).bit_length(), n_bits - 1)
        remainder_bits = n_bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        home_slots = fingerprints >> remainder_bits
        extra_counts = counts - 1
        n_digits = sum(
            (extra_counts >> shift) > 0 for shift in range(0, 63, remainder_bits)
        )
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        positions = packed_offsets + np.maximum.accumulate(home_slots - packed_offsets)

        slots = np.zeros(positions[-1] + n_digits[-1] + 1, np.int64)
        occupied, run_ends, is_digit = np.zeros((3, len(slots)), bool)
        digit_positions = concat_ranges(positions + 1, n_digits)
        slots[positions] = fingerprints & mask
        slots[digit_positions] = (
            np.repeat(extra_counts, n_digits)
            >> (remainder_bits * concat_ranges(0, n_digits))
        ) & mask
        occupied[home_slots] = True
        run_ends[positions[np.roll(is_run_start(home_slots), -1)]] = True
        is_digit[digit_positions] = True
        return cls(quotient_bits, remainder_bits, slots, occupied, run_ends, is_digit)

    @classmethod
    def merge(cls, filters: Sequence[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters losslessly by summing their counts. Sizes may differ, but fingerprint widths must match."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # Each filter's items are already sorted, so the stable sort only has to merge the runs.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = np.flatnonzero(is_run_start(fingerprints[order]))
        n_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            n_bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.concatenate([[0], ends[:-1]]))
        positions = concat_ranges(starts, ends - starts)
        quotients = np.repeat(home_slots, ends - starts)
        is_remainder = ~self.is_digit[positions]
        positions = positions[is_remainder]
        quotients = quotients[is_remainder]

        counts = np.ones(len(positions), np.int64)
        digit_positions = np.flatnonzero(self.is_digit)
        item_indices = np.searchsorted(positions, digit_positions) - 1
        shifts = self.remainder_bits * (digit_positions - positions[item_indices] - 1)
        np.add.at(counts, item_indices, self.slots[digit_positions] << shifts)
        return (quotients << self.remainder_bits) | self.slots[positions], counts

    def to_bytes(self) -> bytes:
        """Serialize the filter using ``remainder_bits + 3`` bits per slot."""
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        slot_bits = np.unpackbits(
            slot_bytes, axis=1, count=self.remainder_bits, bitorder="little"
        )
        table = np.column_stack(
            [self.occupied, self.run_ends, self.is_digit, slot_bits]
        )
        header = struct.pack(
            _HEADER, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        return header + np.packbits(table).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        """Deserialize the output of ``to_bytes``."""
        quotient_bits, remainder_bits, n_slots = struct.unpack_from(_HEADER, data)
        payload = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        table = np.unpackbits(payload, count=n_slots * (remainder_bits + 3)).reshape(
            n_slots, -1
        )
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, : -(-remainder_bits // 8)] = np.packbits(
            table[:, 3:], axis=1, bitorder="little"
        )
        return cls(
            quotient_bits,
            remainder_bits,
            slots.view("<i8").ravel(),
            *table[:, :3].T.astype(bool),
        )
