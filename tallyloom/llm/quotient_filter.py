"""Counting quotient filters for n-grams of up to three word ids.

The ids of an n-gram are packed into one number and that number is permuted.
Its leading bits, the quotient, say in which slot the n-gram is counted; the
slot keeps all the other bits, the remainder. As the permutation can be
undone, nothing is lost: no two n-grams share a counter, and each is read back
from its slot. A filter stores one byte of run length per slot and, for each
counter, only as many bytes as the remainder needs and one byte of count.

Filters are sorted, and those of several tasks merge in that order. Quotients
are spread evenly, so ranges of slots make shards of about equal size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyloom.llm.words import mix

_SLOT_BITS = 20


def _low(bits: int) -> np.uint64:
    return np.uint64(2**bits - 1)


def _compact(values: np.ndarray) -> bytes:
    """One byte for each value below 255, nine for others."""
    return np.minimum(values, 255).astype(np.uint8).tobytes() + values[values >= 255].astype("<u8").tobytes()


def _expand(data: bytes, size: int) -> np.ndarray:
    values = np.frombuffer(data, np.uint8, size).astype(np.uint64)
    values[values == 255] = np.frombuffer(data, "<u8", offset=size)
    return values


def _summed(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal entries added up, in the order of the filter."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    first = np.ones(len(order), bool)
    first[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    at = np.flatnonzero(first)
    sums = np.diff(np.append(at, len(order))).astype(np.uint64) if counts is None else np.add.reduceat(counts[order], at) if len(at) else counts
    return quotients[at], remainders[at], sums


@dataclass(frozen=True)
class NgramFilter:
    """The layout of filters for word ids of up to ``id_bits`` (at most 32) bits, dealt into 2^``shard_bits`` shards or more."""

    id_bits: int
    shard_bits: int

    @property
    def quotient_bits(self) -> int:
        """Enough slots, and so many that the remainder fits 64 bits."""
        return min(self.id_bits, max(_SLOT_BITS, 3 * self.id_bits - 64))

    @property
    def slots(self) -> int:
        """Slots of one shard, about a million at most."""
        return 2 ** min(max(self.quotient_bits - self.shard_bits, 0), _SLOT_BITS)

    @property
    def _remainder_bytes(self) -> int:
        return -(-(3 * self.id_bits - self.quotient_bits) // 8)

    def permute(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(quotients, remainders) of n-grams given as rows of three ids, 0 for none."""
        one, two, three = ids.astype(np.uint64).T
        pair, spare = one << np.uint64(self.id_bits) | two, np.uint64(self.id_bits - self.quotient_bits)
        last = (three ^ mix(pair * np.uint64(0x9E3779B97F4A7C15))) & _low(self.id_bits)
        pair = (pair ^ mix(last + np.uint64(1))) & _low(2 * self.id_bits)
        return last >> spare, (last & _low(int(spare))) << np.uint64(2 * self.id_bits) | pair

    def restore(self, quotients: np.ndarray, remainders: np.ndarray) -> np.ndarray:
        """The n-grams that ``permute`` gave these quotients and remainders."""
        spare = np.uint64(self.id_bits - self.quotient_bits)
        last = quotients << spare | (remainders >> np.uint64(2 * self.id_bits - 1) >> np.uint64(1))
        pair = (remainders ^ mix(last + np.uint64(1))) & _low(2 * self.id_bits)
        three = (last ^ mix(pair * np.uint64(0x9E3779B97F4A7C15))) & _low(self.id_bits)
        return np.stack([pair >> np.uint64(self.id_bits), pair & _low(self.id_bits), three], axis=1)

    def count(self, ids: np.ndarray) -> list[tuple[int, bytes, bytes, bytes]]:
        """A filter of all given n-grams as (shard, run lengths, remainders, counts), without empty shards."""
        quotients, remainders, counts = _summed(*self.permute(ids), None)
        shards = np.unique(quotients // np.uint64(self.slots))
        starts = np.searchsorted(quotients, shards * np.uint64(self.slots))
        found = []
        for shard, start, stop in zip(shards, starts, [*starts[1:], len(quotients)], strict=True):
            runs = np.bincount((quotients[start:stop] - shard * np.uint64(self.slots)).astype(np.int64), minlength=self.slots)
            kept = remainders[start:stop].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self._remainder_bytes]
            found.append((int(shard), _compact(runs), kept.tobytes(), _compact(counts[start:stop])))
        return found

    def merge(self, shard: int, filters: list[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """(n-grams, counts) of one shard over several filters."""
        parts = []
        for runs, kept, counts in filters:
            lengths = _expand(runs, self.slots).astype(np.int64)
            remainders = np.zeros((lengths.sum(), 8), np.uint8)
            remainders[:, : self._remainder_bytes] = np.frombuffer(kept, np.uint8).reshape(-1, self._remainder_bytes)
            slots = np.repeat(np.arange(self.slots, dtype=np.uint64), lengths) + np.uint64(shard * self.slots)
            parts.append((slots, remainders.view("<u8").ravel(), _expand(counts, len(slots))))
        quotients, remainders, counts = _summed(*(np.concatenate(p) for p in zip(*parts, strict=True)))
        return self.restore(quotients, remainders), counts
