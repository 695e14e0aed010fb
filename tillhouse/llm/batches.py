"""Process text as flat NumPy arrays inside Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.expressions import ASCII_WHITESPACE, get_passthrough_columns

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds worker memory.
SLICE_BYTES = 512 * 1024


def map_arrow_slices(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[Column],
    func: Callable[..., Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow arrays of `input_cols` and return `keep_cols` plus its outputs.

    `func` receives whole rows, about `slice_bytes` of input at a time, and returns one value per
    row for each column in `output_ddl`. Inputs must not be null.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_types = [to_arrow_type(field.dataType) for field in output_schema]
    passthrough_cols = get_passthrough_columns(keep_cols, output_schema.names)
    input_df = df.select(*passthrough_cols, *input_cols)
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    schema = StructType(
        df.select(*passthrough_cols).schema.fields + output_schema.fields
    )
    n_passthrough = len(passthrough_cols)
    names = schema.names

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        variable_width_cols = (
            col
            for col in batch.columns[n_passthrough:]
            if not pa.types.is_primitive(col.type)
        )
        slice_ids = sum(map(offsets_of, variable_width_cols))[:-1] // slice_bytes
        slice_starts = np.flatnonzero(is_run_start(slice_ids))
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            columns = batch.slice(start, end - start).columns
            results = func(*columns[n_passthrough:])
            results = [
                pa.array(result).cast(dtype)
                for result, dtype in zip(results, output_types)
            ]
            yield pa.RecordBatch.from_arrays(columns[:n_passthrough] + results, names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slices in map(process_batch, batches):
            yield from slices
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_partition, schema)


def offsets_of(values: pa.Array) -> np.ndarray:
    """Return the buffer offsets of a string, binary or list array, including the end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    offset_dtype = np.int64 if str(values.type).startswith("large") else np.int32
    offsets = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )
    return offsets[values.offset :].astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their zero-based offsets."""
    offsets = offsets_of(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data of any item size; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    owners: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.Array:
    """Build one list of structs per row. Structs must be sorted by `owners`, their row indices."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owners, minlength=n_rows)), structs
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_segments(
    values: np.ndarray, offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the selected segments of a flat array and return them with their new offsets."""
    lengths = np.diff(offsets)[segment_ids]
    new_offsets = lengths_to_offsets(lengths)
    return (
        values[
            np.arange(new_offsets[-1])
            + np.repeat(offsets[segment_ids] - new_offsets[:-1], lengths)
        ],
        new_offsets,
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def position_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(is_run_start(values), indices, 0))


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode an array, returning the indices and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string or binary value."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective 64-bit mixing function with full avalanche."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def build_byte_classes(separators: str, second_class: str = "") -> bytes:
    """Build a byte-class lookup table for `Tokens`. Unlisted bytes, even non-ASCII, get class 1."""
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in second_class else 1
        for byte in range(256)
    )


WORD_BYTE_CLASSES = build_byte_classes(ASCII_WHITESPACE)


class Tokens:
    """A tokenized batch of texts. A token is a maximal run of non-separator bytes of one class.

    Token `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`. Text `t` contains the
    tokens from `offsets[t]` (inclusive) to `offsets[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, class_table: bytes):
        self.data, self.text_starts = flatten_bytes(texts)
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(class_table) + b"\0", np.uint8
        )
        is_boundary = is_run_start(byte_classes)
        is_boundary[self.text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[boundaries])
        self._starts = boundaries[token_runs]
        self._ends = boundaries[token_runs + 1]
        tokens = build_binary_array(
            self.data[byte_classes[:-1] > 0],
            lengths_to_offsets(self._ends - self._starts),
        )
        self.codes, self.vocabulary = dictionary_encode(tokens)
        self.offsets = np.searchsorted(self._starts, self.text_starts)
        self.owners = offsets_to_segment_ids(self.offsets)

    def spans(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each token span within its text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        base_offsets = to_char_offsets(self.text_starts[self.owners[first_tokens]])
        return (
            to_char_offsets(self._starts[first_tokens]) - base_offsets,
            to_char_offsets(self._ends[last_tokens]) - base_offsets,
        )
