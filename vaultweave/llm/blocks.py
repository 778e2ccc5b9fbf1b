"""Helpers for processing Arrow text columns in size-bounded blocks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
_ROWS_PER_BATCH = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``block_bytes`` bytes. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = lengths_to_offsets(lengths)[:-1] // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to ``BLOCK_BYTES``, unless the session already sets a limit.

    By default Spark sends up to 64 MB per batch, and both the JVM and Python hold several off-heap copies of it.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)


def make_blockwise_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow text UDF. Each task calls ``make_transform`` once and applies the result to every block."""

    def transform_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for block in iter_blocks(batch, block_bytes):
                yield transform(block)
                pa.default_memory_pool().release_unused()

    configure_arrow_batch_size()
    return F.arrow_udf(transform_blocks, result_type)


def map_to_rows(
    df: DataFrame,
    make_rows: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``make_rows`` to each partition's Arrow batches and emit the resulting rows in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = make_rows(batches)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    configure_arrow_batch_size()
    return df.mapInArrow(map_partition, schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text block: word ``i`` is ``distinct[codes[i]]`` and belongs to row ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase A-Z, split on ASCII whitespace and dictionary-encode the words. Null texts produce no words."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        row_indices = token_lists.value_parent_indices().filter(is_word)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
        )
