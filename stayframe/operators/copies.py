"""Represent identical rows as one row and a count, keeping heavily duplicated data cheap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(
    df: DataFrame, chunk_size: int = 10_000, number_as: str | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1 in the column ``number_as`` if given.

    Large counts are split into chunks and distributed across tasks.
    """
    copies = col("copies")
    chunks_df = df.filter(copies > 0).withColumn(
        "_first", explode(sequence(lit(1), copies, lit(chunk_size)))
    )
    copy_numbers = sequence("_first", least(col("_first") + chunk_size - 1, copies))
    repartitioned_df = chunks_df.repartition(*chunks_df.columns)
    expanded_df = repartitioned_df.withColumn(
        number_as or "_number", explode(copy_numbers)
    )
    return expanded_df.drop("copies", "_first", "_number")
