"""Helpers for running vectorised code over a text column in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text.
MAX_SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several copies of a batch outside the JVM heap, at 64 MB each by default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 * MAX_SLICE_BYTES))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of text in the first column.

    Rows are never split, so a slice can exceed the limit by at most the size of its last text.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).to_numpy().astype(np.int64) + 1
        offsets = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for offset, length in zip(offsets, np.diff(offsets, append=batch.num_rows)):
            yield batch.slice(offset, length)


def annotate(
    docs: DataFrame,
    text_col: str,
    annotator_factory: Callable[[], Callable[[pa.Array], Sequence]],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to every row, without a shuffle.

    Each task calls ``annotator_factory`` once to get a function that maps texts to the new
    columns. Null texts are passed as empty strings. Only the input columns in ``keep`` (default:
    all) are retained, and new columns replace existing columns of the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    new_schema = StructType.fromDDL(schema)
    new_types = to_arrow_schema(new_schema).types
    requested_cols = docs.columns if keep is None else keep
    passthrough_cols = [
        name for name in requested_cols if name.lower() not in new_schema.names
    ]
    output_cols = passthrough_cols + new_schema.names

    def annotate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        annotator = annotator_factory()
        for batch in slice_batches(batches, slice_bytes):
            values = annotator(batch.column(0))
            new_arrays = [
                pa.array(value, dtype)
                for value, dtype in zip(values, new_types, strict=True)
            ]
            yield pa.record_batch(batch.columns[1:] + new_arrays, names=output_cols)

    input_exprs = [text_or_empty(text_col), *map(column, passthrough_cols)]
    input_df = docs.select(*[expr.alias(f"c{i}") for i, expr in enumerate(input_exprs)])
    output_fields = [*docs.select(*map(column, passthrough_cols)).schema, *new_schema]
    return input_df.mapInArrow(annotate_partition, StructType(output_fields))
