"""Small numpy building blocks for the work inside tasks."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto values that look random."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """``scramble`` for a single number."""
    value = (value + int(GOLDEN_GAMMA)) % (1 << 64)
    for shift, mixer in zip((30, 27), MIX_MULTIPLIERS):
        value = (value ^ value >> shift) * int(mixer) % (1 << 64)
    return value ^ value >> 31


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """The XXH64 of each span of the bytes."""
    spans = map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(seed)), np.uint64, len(starts)
    )


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of every run of ``length`` consecutive hashes, by position of its first.

    Runs double in length from pass to pass, so long runs cost only a logarithmic number of passes.
    """
    if len(hashes) < length:
        return hashes[:0]
    if length == 1:
        return hashes
    half = length // 2
    halves = rolling_hashes(hashes, half)
    runs = (
        halves[:-half] * np.uint64(pow(int(GOLDEN_GAMMA), half, 1 << 64))
        + halves[half:]
    )
    return runs[:-1] * GOLDEN_GAMMA + hashes[length - 1 :] if length % 2 else runs


def rolling_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The least value of every run of ``length`` consecutive values, by position of its first."""
    if len(values) < length:
        return values[:0]
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open spans."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.subtract.at(depth, ends, np.int32(1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Equal numbers for equal values, counting from 0 in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def duplicate_mask(numbers: np.ndarray) -> np.ndarray:
    """Which of the results of ``number_values`` also occur at an earlier position."""
    return np.diff(np.maximum.accumulate(numbers), prepend=-1) == 0


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The consecutive pieces of a byte array as an Arrow array, without copying them."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``byte_strings``, for strings or bytes. A null is empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive values gathered into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )
