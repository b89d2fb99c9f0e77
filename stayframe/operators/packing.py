"""Compact encodings of wide values that reduce shuffle and sort size."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    isnull,
    length,
    lit,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

_MAX_CODED_ITEMS = 1024
_MAX_CODED_LENGTH = 200


class ListDictionaryEncoder:
    """Dictionary-encodes a string array column, using one character per frequent item in ``df``.

    Items outside the dictionary are kept as strings, so the encoding is lossless.
    """

    def __init__(self, df: DataFrame, column: str, max_items: int = _MAX_CODED_ITEMS):
        items_df = df.select(explode(column).alias("item"))
        counts_df = (
            items_df.filter(length("item") <= _MAX_CODED_LENGTH).groupBy("item").count()
        )
        common_items = [
            row.item for row in counts_df.orderBy(desc("count"), "item").take(max_items)
        ]
        self._common = _array_literal(common_items)
        self._codes = _array_literal(
            [chr(index) for index in range(len(common_items) + 1)]
        )
        self._column = column

    def pack(self, df: DataFrame) -> DataFrame:
        """Encode each array as a ``codes`` string, with fallback ``texts`` where the code is 0."""

        def lookup_index(item: Column) -> Column:
            return coalesce(array_position(self._common, item), lit(0))

        codes = transform("_numbers", lambda index: get(self._codes, index.cast("int")))
        texts = zip_with(
            self._column, "_numbers", lambda item, index: when(index == 0, item)
        )
        encoded = struct(
            array_join(codes, "").alias("codes"),
            when(array_min("_numbers") == 0, texts).alias("texts"),
        )
        indexed_df = df.withColumn("_numbers", transform(self._column, lookup_index))
        return indexed_df.withColumn(self._column, encoded).drop("_numbers")

    def unpack(self, df: DataFrame) -> DataFrame:
        """Decode the output of :meth:`pack`, preserving partitioning and row order."""
        codes = col(self._column)["codes"]
        texts = col(self._column)["texts"]

        def decode_item(code: Column, position: Column) -> Column:
            return coalesce(get(self._common, F.ascii(code) - 1), get(texts, position))

        code_array = when(codes == "", _array_literal([])).otherwise(split(codes, ""))
        return df.withColumn(self._column, transform(code_array, decode_item))


def _array_literal(items: list[str]) -> Column:
    return from_json(lit(json.dumps(items)), "array<string>")


def row_hash(df: DataFrame, *columns: str) -> Column:
    """Return a 64-bit hash of ``columns`` for detecting changes between versions of a row.

    Spark's hash skips nulls. This one includes their positions and distinguishes null from empty.
    """

    def encode_nulls(name: str) -> Column:
        is_nested = isinstance(df.schema[name].dataType, ArrayType | StructType)
        return to_json(array(name)) if is_nested else isnull(name)

    return xxhash64(*columns, *map(encode_nulls, columns))
