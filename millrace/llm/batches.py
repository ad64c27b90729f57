"""Executor-side text helpers: size-bounded batching and vectorized character and word operations."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.functions.names import ColumnOrName
from millrace.llm.columns import valid_utf8_text

SLICE_BYTES = 2 << 20
TABLE_SIZE = 0x10000


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices that exceed ``max_bytes`` by less than their last text's size."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    batch_fn: Callable[..., Iterable],
    result_type: str,
    text: ColumnOrName,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` in an Arrow UDF. It takes a list of complete texts and returns one value per text.

    Each call gets about ``slice_bytes`` of text, with nulls as empty strings, plus one list per extra column.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                batch_fn(*(values[row_slice].to_pylist() for values in columns)),
                arrow_type,
            )
            for row_slice in slice_by_bytes(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(process_batch, spark_type)(valid_utf8_text(text), *extra_columns)


def build_character_table(translate: Callable[[str], str]) -> np.ndarray:
    """Build a ``translate`` lookup table for the Basic Multilingual Plane, indexed by :func:`code_points`."""
    return np.array(
        [ord(translate(chr(code))) for code in range(TABLE_SIZE)], np.uint16
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each followed by a newline, and their start offsets.

    Characters outside the Basic Multilingual Plane become U+FFFF, so offsets still count code points.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.minimum(codes, TABLE_SIZE - 1).astype(np.uint16), starts


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def substrings(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract each ``codes[start:end]`` of 16-bit characters as UTF-16 binary. Ranges must be ascending."""
    offsets = (
        np.append(np.column_stack([starts, ends]), len(codes)).astype(np.int64) * 2
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
    spans_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


def dictionary_encode_strings(values: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the distinct :func:`substrings` and each value's index. Values must not contain newlines."""
    encoded = values.dictionary_encode()
    dictionary_list = pa.LargeListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary
    )
    joined = pc.binary_join(
        dictionary_list, pa.scalar("\n".encode("utf-16-le"), pa.large_binary())
    )
    strings = joined[0].as_py().decode("utf-16-le").split("\n") if len(values) else []
    return strings, encoded.indices.to_numpy()


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Apply each ``(start, end, replacement)``. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(spans, key=lambda span: span[0]):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
