"""Bitmap filters for key sets that are too large to broadcast directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_date,
    xxhash64,
)

from stayframe.frames import repartition_for_fanout

# The Bloom filter uses 16 bits per key, capped at 32 MB. Below 4 bits per key, the false positive
# rate is too high to be useful.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_MAX_BLOOM_FILTER_WORDS = 1 << 22

# At one bit per row, this many positions produce a broadcast table of about 150 MB.
_MAX_BROADCAST_POSITIONS = 1_000_000_000

POSITION_COLUMNS = ("_file", "_row")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Filter ``df`` with a Bloom filter of ``keys_df``, sized for about ``key_count`` distinct keys.

    All matching rows are kept, along with some false positives. ``df`` is not shuffled, and rows
    with the same key are kept or dropped together.
    """
    num_words = min(key_count // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)
    key_types_match = df.select(*keys_df.columns).dtypes == keys_df.dtypes
    if key_count > num_words * _MAX_KEYS_PER_WORD or not key_types_match:
        return df
    key_hash = xxhash64(*keys_df.columns)
    mask_1, mask_2, mask_3 = (
        bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12)
    )
    mask = mask_1.bitwiseOR(mask_2).bitwiseOR(mask_3)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    return df.join(
        broadcast(_build_bitmap(keys_df, word_index, mask)),
        _bitmap_join_condition(word_index, mask),
        "left_semi",
    )


def with_position(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` (file path hash and row index) to a Parquet scan."""
    file_hash = xxhash64("_metadata.file_path").alias("_file")
    return scan_df.select("*", file_hash, col("_metadata.row_index").alias("_row"))


def exclude_positions(
    df: DataFrame, excluded_df: DataFrame, row_count: int
) -> DataFrame:
    """Anti-join ``df``, which has ``row_count`` rows, to ``excluded_df`` on ``POSITION_COLUMNS``."""
    word_index = shiftright("_row", 6)
    mask = bit_mask(col("_row"))
    bitmap_df = _build_bitmap(excluded_df, word_index, mask, "_file").withColumnRenamed(
        "_file", "_marked_file"
    )
    bitmap_df = bitmap_df.hint(
        "broadcast" if row_count <= _MAX_BROADCAST_POSITIONS else "merge"
    )
    is_excluded = (col("_file") == col("_marked_file")) & _bitmap_join_condition(
        word_index, mask
    )
    return df.join(bitmap_df, is_excluded, "left_anti").drop(*POSITION_COLUMNS)


def distinct_days(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return distinct (``key``, ``date_col``) pairs, including nulls, partitioned by ``key``.

    Up to 64 dates are packed into each 64-bit word to reduce shuffle size.
    """
    epoch_day = unix_date(date_col)
    bits = bit_or(bit_mask(coalesce(epoch_day, lit(0)))).alias("_bits")
    words_df = df.groupBy(key, shiftright(epoch_day, 6).alias("_word")).agg(bits)
    bit_index = explode(sequence(lit(0), lit(63))).alias("_place")
    exploded_df = (
        repartition_for_fanout(words_df, key)
        .sortWithinPartitions(key, "_word")
        .select("*", bit_index)
    )
    set_bits_df = exploded_df.filter(getbit("_bits", col("_place")) == 1)
    return set_bits_df.select(
        key, date_from_unix_date(expr("_word * 64 + _place")).alias(date_col)
    )


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def _build_bitmap(
    df: DataFrame, word_index: Column, mask: Column, *group_cols: str
) -> DataFrame:
    """OR each row's ``mask`` into the word at ``word_index``, in blocks of 64 words."""
    words_df = df.groupBy(*group_cols, word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    blocks_df = words_df.groupBy(
        *group_cols, shiftright("_word", 6).alias("_block")
    ).agg(
        expr("map_from_entries(collect_list(struct(int(_word & 63), _bits))) AS _words")
    )
    return blocks_df.withColumn(
        "_words", expr("transform(sequence(0, 63), n -> _words[n])")
    )


def _bitmap_join_condition(word_index: Column, mask: Column) -> Column:
    """Match a row to its :func:`_build_bitmap` block if every bit of ``mask`` is set there."""
    word = get("_words", word_index.bitwiseAND(63).cast("int"))
    return (shiftright(word_index, 6) == col("_block")) & (
        word.bitwiseAND(mask) == mask
    )
