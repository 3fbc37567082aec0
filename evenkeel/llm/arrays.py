"""NumPy array utilities."""

from collections.abc import Iterator

import numpy as np

# Shifts and multipliers of the SplitMix64 finalizer (Steele, Lea and Flood, 2014).
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with a bijective mixer whose output bits appear independent."""
    bits = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return cumulative sums over rows with a leading zero, so a range sum is one subtraction."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), dtype)
    np.cumsum(values, axis=0, dtype=dtype, out=sums[1:])
    return sums


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - prefix_sums(sizes)[:-1])[range_ids],
    )


def batch_slices(n_rows: int, batch_size: int) -> Iterator[slice]:
    """Return consecutive slices of at most ``batch_size`` rows."""
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits."""
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit values; the inverse of ``to_bits``."""
    return np.packbits(bits).view(np.uint64)
