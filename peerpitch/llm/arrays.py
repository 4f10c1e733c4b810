"""NumPy and Arrow building blocks for the work inside tasks.

Ragged data is held as in Arrow: one flat array of values, and ``offsets`` such that row ``i`` owns the values from
``offsets[i]`` up to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_uint64(n: int, seed: int) -> np.ndarray:
    """``n`` pseudo-random 64-bit values that are the same on every machine and NumPy version."""
    return mix64(
        (np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * GOLDEN_GAMMA
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def numbered(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of rows with these lengths, its row and its place in the row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def sorted_columns(batch: pa.RecordBatch, keys: Sequence[str]) -> dict[str, np.ndarray]:
    """The columns of a batch of numbers, with the rows in the order of ``keys``."""
    order = np.lexsort([batch[key].to_numpy() for key in reversed(keys)])
    return {name: batch[name].to_numpy()[order] for name in batch.column_names}


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls. The bytes are not copied."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and offsets of a list array without nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row's values as raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def iter_row_slices(offsets: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows with at most ``most`` values in all. A row with more is a slice of its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, which does not depend on where the span lies."""
    lengths = ends - starts
    blocks_at = sliding_uint64(data)
    sums = mix64(
        (blocks_at[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")) + GOLDEN_GAMMA
    )
    # Most words fit that first block.
    longer = np.flatnonzero(lengths > 8)
    n_further = lengths[longer] - 1 >> 3
    span, place = numbered(n_further)
    at = starts[longer][span] + 8 * (place + 1)
    blocks = blocks_at[at] & _LOW_BYTE_MASKS.take(ends[longer][span] - at, mode="clip")
    sums[longer] += np.add.reduceat(
        mix64(blocks + (place + 2).astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_further)[:-1],
    )
    return mix64(sums + lengths.astype(np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_strings(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def map_characters(
    text: str, describe: Callable[[str], int], dtype: type
) -> np.ndarray:
    """``describe`` of every character of a text, called once for each distinct one."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = np.zeros(int(points.max(initial=0)) + 1, dtype)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [describe(chr(point)) for point in present]
    return table[points]
