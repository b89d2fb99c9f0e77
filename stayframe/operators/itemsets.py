"""Level-wise mining of bounded-size frequent itemsets using bitmaps."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_divide,
)

from stayframe.frames import repartition_for_fanout, union_all
from stayframe.workspace import materialize


def frequent_itemsets(
    baskets_df: DataFrame, min_support: float, max_size: int
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items with support of at least ``min_support``.

    ``baskets_df`` has an array of distinct ``items``. The result has each itemset's sorted
    ``items``, its exact ``count`` and its ``support``.

    Baskets are packed 64 to a block, with one bit mask per block and item, so a single AND
    extends an itemset in 64 baskets at once and blocks are evenly sized by construction. MLlib's
    FP-growth has no size limit: many copies of one large basket would make it enumerate all subsets.
    """
    indexed_df = materialize(
        baskets_df.select("items", monotonically_increasing_id().alias("number"))
    )
    basket_count = indexed_df.count()
    min_count = math.ceil(Fraction(str(min_support)) * basket_count)

    def find_frequent(masks_df: DataFrame, item_cols: list[str]) -> DataFrame:
        counts_df = masks_df.groupBy(*item_cols).agg(
            F.sum(bit_count("mask")).alias("count")
        )
        return materialize(counts_df.filter(col("count") >= min_count))

    masks_df = (
        indexed_df.select("number", explode("items").alias("item_1"))
        .groupBy(shiftright("number", 6).alias("block"), "item_1")
        .agg(expr("bit_or(shiftleft(1L, int(number % 64)))").alias("mask"))
    )
    item_cols = ["item_1"]
    levels = [find_frequent(masks_df, item_cols)]
    singletons_df = materialize(masks_df.join(levels[0], item_cols, "left_semi"))

    # The masks are small but fan out in the joins, so repartition them first.
    masks_df = repartition_for_fanout(singletons_df, "block")
    for size in range(2, max_size + 1):
        new_item_col = f"item_{size}"
        extensions_df = singletons_df.withColumnsRenamed(
            {"item_1": new_item_col, "mask": "added_mask"}
        )
        masks_df = (
            masks_df.join(levels[-1], item_cols, "left_semi")
            .join(extensions_df, "block")
            .withColumn("mask", col("mask").bitwiseAND(col("added_mask")))
            .filter((col(new_item_col) > col(item_cols[-1])) & (col("mask") != 0))
            .drop("added_mask")
        )
        item_cols = [*item_cols, new_item_col]
        levels.append(find_frequent(masks_df, item_cols))

    itemsets_df = union_all(
        level_df.select(array(*item_cols[:size]).alias("items"), "count")
        for size, level_df in enumerate(levels, start=1)
    )
    return itemsets_df.withColumn("support", try_divide("count", lit(basket_count)))
