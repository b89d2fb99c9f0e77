"""Helpers for creating, combining and formatting DataFrames."""

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid Python workers."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls if ``fill_missing``."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, fill_missing), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_all`, adding each DataFrame's name as the leading column ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop internal columns, whose names start with an underscore."""
    return df.drop(*[name for name in df.columns if name.startswith("_")])


def format_result(df: DataFrame) -> DataFrame:
    """Format job output by casting decimals to doubles and dropping internal columns."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return drop_internal_columns(
        df.withColumns({name: col(name).cast("double") for name in decimal_cols})
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count before a fan-out, even for small inputs."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
