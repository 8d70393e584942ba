"""Small NumPy idioms that the tasks share."""

from collections.abc import Callable, Iterator

import numpy as np

# An odd multiplier with well-spread bits, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its size, all in one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal neighbours."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(values))


def bounded_slices(sizes: np.ndarray | list[int], limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to less than `limit` plus one element."""
    for start, length in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable `argsort` of 64-bit hashes.

    A plain sort is much faster, so positions ride along in the low bits first. That leaves next
    to nothing for the second sort to do.
    """
    return _sort_hashes(hashes)[0]


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The `hash_order`, and the hashes in that order."""
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = hashes & ~low_bits
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low_bits
    order = tagged.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] >= ordered[:-1]).all():
        return order, ordered
    again = np.argsort(ordered, kind="stable")
    return order.take(again), ordered.take(again)


def distinct_hashes(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in ascending order."""
    ordered = np.sort(hashes)
    return ordered[find_runs(ordered)[0]]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and which of them each input is."""
    order, ordered = _sort_hashes(hashes)
    starts, lengths = find_runs(ordered)
    numbers = np.empty(len(hashes), np.int32)
    numbers[order] = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    return ordered[starts], numbers


def find_sorted_indices(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted array, or -1 if it is missing."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """One value for each `width` consecutive ones, combined from two halves that may overlap."""
    if width == 1:
        return values
    halves = reduce_windows(values, width - width // 2, combine)
    return combine(halves[: -(width // 2)], halves[width // 2 :])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each `width` consecutive hashes."""
    return reduce_windows(
        hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Counts in 32 bits, if that leaves room to add up eight of them."""
    return counts.astype(np.int32) if counts.max(initial=0) < 2**28 else counts


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Integers from zero up as seven bits a byte (LEB128), and the bounds of each one's bytes."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 2**bits
    bounds = sizes_to_offsets(lengths)
    data = np.empty(bounds[-1], np.uint8)
    at = bounds[:-1]
    while len(at):
        data[at] = values.astype(np.uint8)
        more = np.flatnonzero(values > 127)
        data[at[more]] |= 128
        at, values = at[more] + 1, values[more] >> 7
    return data, bounds


def from_varints(data: np.ndarray) -> np.ndarray:
    """The integers in the bytes of `to_varints`."""
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    longer = np.flatnonzero(data[ends - 1] > 127)
    back = 1
    while len(longer):
        at = ends[longer] - back
        values[longer] = values[longer] << 7 | data[at] & 127
        longer = longer[data[at - 1] > 127]
        back = back + 1
    return values
