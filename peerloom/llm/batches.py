"""Running numpy and Arrow code over a text column, a bounded slice at a time."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerloom.functions.shipping import ship_package

# Working arrays take some tens of bytes per byte of text, so this bounds a Python worker's memory.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about `slice_bytes`, with null as empty text; at least one."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    for run in slice_by_size(sizes, slice_bytes):
        yield texts[run]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to about `limit`; at least one."""
    cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1).tolist()
    return map(slice, [0, *cuts], [*cuts, len(sizes)])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by an integer `key`, cut anew so that the rows of a key are in one batch."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {name.lower() for name in rows.columns}
    return next(name for number in count() if (name := f"_{stem}{number}") not in taken)


def with_computed_columns(
    rows: DataFrame, column: str, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns of `schema`, which `compute` returns by name for each slice of a text column.

    Only that column is sent to Python. The others are kept, but for namesakes of the new ones.
    """
    ship_package(rows.sparkSession)
    added = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in iter_text_slices(texts):
                yield pa.record_batch(
                    compute(part), schema=arrow_schema
                ).to_struct_array()
            # Workers outlive their tasks, and both allocators would keep what they once needed in each.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    # Unless marked so, the function would be run once more for a filter on its result.
    function = arrow_udf(compute_slices, added).asNondeterministic()
    result = unique_column_name(rows, "computed")
    return (
        rows.withColumn(result, function(col(column).cast("string")))
        .withColumns({name: col(result)[name] for name in added.names})
        .drop(result)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which the texts begin and the last ends."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
