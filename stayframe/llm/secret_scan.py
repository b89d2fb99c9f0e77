"""Detect secrets in text using known patterns and statistical randomness tests.

Only built-in Spark functions are used. Texts are read once and never shuffled. The stored
intermediate matches contain offsets, hashes and p-values, not the secrets themselves.
"""

import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stayframe.llm import randomness
from stayframe.llm.batches import column, text_or_empty
from stayframe.llm.scratch import store

# Matches of these patterns are reported without being tested for randomness.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6

# Candidates for the randomness tests, which lack statistical power on shorter tokens.
RANDOM_KIND = "random"
_MIN_CANDIDATE_CHARS = 20
_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_CHARS},}}"
# No alphabet has characters from both of the first two classes, so one or both must be separators.
_SEPARATOR_PATTERNS = ("[+/]", "[_-]", "[+/_-]")
# Single-case words, with or without separators, and plain numbers do not encode random bytes.
_PLAIN_WORD_PATTERN = r"^(?:[A-Z]?[a-z+/_-]*|[A-Z+/_-]*|[0-9+/_-]*)$"

# A token's encoding is the first of these alphabets that contains all its characters.
_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": "+/" + _ALPHANUMERIC,
    "base64url": "-_" + _ALPHANUMERIC,
}

# Each stratum's p-value threshold is chosen from 1/2, 1/4, ... 1/1024.
_SIGNIFICANCE_LEVELS = 10


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return one row per detected secret.

    The columns are ``doc_id``, ``kind``, ``start``, ``end``, ``encoding``, ``p_value`` and
    ``text_hash``. Offsets are in code points and ``end`` is exclusive. ``text_hash`` is the
    text's ``xxhash64`` and distinguishes texts that share an id.

    The kinds in ``SECRET_PATTERNS`` are matched leftmost, without overlap within a kind. The kind
    ``random`` is a token outside those matches whose characters look uniform and independent in
    its encoding; only this kind has an encoding and a p-value. The minimum p-value is calibrated
    on the whole corpus, per encoding and length bucket, so that at most about
    ``false_discovery_rate`` of the distinct reported tokens are not random. Token frequency has
    no effect. A token that fits no encoding, such as a key in a URL, is split and tested in
    segments. Overlapping reported segments are merged into one span, with the encoding and
    p-value of the longest. The span may include adjacent words that fit a segment's alphabet.

    Null texts, empty texts and empty tables produce no rows. Texts of any length are scanned in
    full. Duplicate rows count once, a null id is a valid id, and other columns are ignored.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    matches = store(
        _run_randomness_tests(
            _filter_candidates(
                _split_candidates(_resolve_offsets(_extract_matches(texts)))
            )
        )
    )
    cutoffs = broadcast(_compute_fdr_cutoffs(matches, false_discovery_rate))
    return _merge_overlapping_spans(
        matches.join(cutoffs, ["encoding", "length_class"], "left").filter(
            (col("kind") != RANDOM_KIND) | (col("level") <= col("last_level"))
        )
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Extract each pattern's matches, with their index (``place``) and preceding ``gap``."""

    def match_pattern(kind: str, pattern: str) -> Column:
        def with_gaps(tokens: Column) -> Column:
            gaps = F.slice(split("text", pattern), 1, size(tokens))
            pairs = zip_with(
                tokens,
                gaps,
                lambda token, gap: struct(token.alias("token"), gap.alias("gap")),
            )
            return transform(
                pairs,
                lambda pair, index: struct(
                    lit(kind).alias("kind"),
                    index.alias("place"),
                    pair["token"].alias("token"),
                    length(pair["gap"]).alias("gap"),
                ),
            )

        # Only texts with matches are scanned a second time to compute the gaps.
        extracted = array(regexp_extract_all("text", lit(pattern), 0))
        return flatten(
            transform(F.filter(extracted, lambda tokens: size(tokens) > 0), with_gaps)
        )

    all_matches = concat(
        *[
            match_pattern(*item)
            for item in {**SECRET_PATTERNS, RANDOM_KIND: _CANDIDATE_PATTERN}.items()
        ]
    )
    hashed_texts = texts.withColumn("text_hash", xxhash64("text"))
    return hashed_texts.select("doc_id", "text_hash", inline(all_matches)).distinct()


def _resolve_offsets(matches: DataFrame) -> DataFrame:
    """Convert gaps to offsets, then drop assignments whose values are too short to be secrets."""
    running_window = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("place")
    assigned_value = regexp_extract("token", SECRET_PATTERNS["assign"], 2)
    return (
        matches.repartition("doc_id", "text_hash")
        .withColumn("end", F.sum(col("gap") + length("token")).over(running_window))
        .withColumn("start", col("end") - length("token"))
        .filter(
            (col("kind") != "assign") | (length(assigned_value) >= MIN_ASSIGNED_CHARS)
        )
    )


def _split_candidates(matches: DataFrame) -> DataFrame:
    """Split each candidate that fits no alphabet into segments, once per separator pattern."""
    token = col("token")
    is_known_pattern = col("kind") != RANDOM_KIND
    has_mixed_separators = (
        ~is_known_pattern
        & token.rlike(_SEPARATOR_PATTERNS[0])
        & token.rlike(_SEPARATOR_PATTERNS[1])
    )
    splits = array(*[split(token, separator) for separator in _SEPARATOR_PATTERNS])
    segmentations = when(has_mixed_separators, splits).otherwise(array(array(token)))
    match_key = ["doc_id", "text_hash", "kind", "start"]
    running_window = Window.partitionBy(*match_key, "way").orderBy("place")
    return (
        matches.select(*match_key, posexplode(segmentations).alias("way", "pieces"))
        .select(*match_key, "way", posexplode("pieces").alias("place", "token"))
        .withColumn(
            "end", col("start") + F.sum(length(token) + 1).over(running_window) - 1
        )
        .withColumn("start", col("end") - length(token))
        .filter(is_known_pattern | (length(token) >= _MIN_CANDIDATE_CHARS))
    )


def _filter_candidates(matches: DataFrame) -> DataFrame:
    """Drop candidates that are plain words or are contained in a match of a known pattern."""
    is_known_pattern = col("kind") != RANDOM_KIND
    running_window = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    max_pattern_end = F.max(when(is_known_pattern, col("end")).otherwise(0)).over(
        running_window
    )
    return matches.withColumn("covered_to", max_pattern_end).filter(
        is_known_pattern
        | ((col("end") > col("covered_to")) & ~col("token").rlike(_PLAIN_WORD_PATTERN))
    )


def _run_randomness_tests(matches: DataFrame) -> DataFrame:
    """Test candidates for randomness. A ``level`` of k means a p-value of at least ``2 ** -k``."""
    token = when(col("kind") == RANDOM_KIND, col("token"))
    encoding_cases = [
        when(
            token.rlike(f"^[{re.escape(alphabet)}]+$"),
            struct(
                lit(name).alias("name"),
                lit(alphabet).alias("alphabet"),
                lit(_char_class_boundaries(alphabet)).alias("class_edges"),
            ),
        )
        for name, alphabet in ENCODINGS.items()
    ]
    alphabet = col("inferred.alphabet")
    symbols = transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1)
    tests = (randomness.uniformity, randomness.runs, randomness.serial_correlation)
    p_value = randomness.combine_p_values(
        *[test(col("symbols"), col("size")) for test in tests],
        randomness.chi_squared_uniformity(col("symbols"), col("inferred.class_edges")),
    )
    level = greatest(lit(1), ceil(-log2("p_value")))
    return (
        matches.withColumn("inferred", coalesce(*encoding_cases))
        .withColumns({"symbols": symbols, "size": length(alphabet)})
        .select(
            "doc_id",
            "text_hash",
            "kind",
            "start",
            "end",
            xxhash64(token).alias("token_hash"),
            col("inferred.name").alias("encoding"),
            floor(2 * log2(length("token"))).alias("length_class"),
            when(token.isNotNull(), p_value).alias("p_value"),
        )
        .withColumn("level", when(col("p_value") >= 0.5**_SIGNIFICANCE_LEVELS, level))
    )


def _char_class_boundaries(alphabet: str) -> list[int]:
    """Return the boundary indices of the non-letter, uppercase and lowercase classes.

    Identifiers differ from random tokens mostly in their mix of character classes.
    """
    return sorted({0, alphabet.find("A"), alphabet.find("a"), len(alphabet)} - {-1})


def _compute_fdr_cutoffs(matches: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return each stratum's most lenient level that satisfies the false discovery rate.

    There are at most 8 encodings by 62 length buckets.

    Random tokens have uniform p-values, while other tokens cluster near zero, less tightly when
    they are short. Twice the count above one half therefore estimates the number of random tokens
    in a stratum (Storey, 2002), and any excess over their expected share above a threshold counts
    as false discoveries. The estimate is increased by its standard error so that an isolated key
    is not missed by chance. Duplicates of a token have the same p-value and add no evidence, so
    only distinct tokens are counted.
    """
    stratum_cols = ["encoding", "length_class"]
    running_window = Window.partitionBy(*stratum_cols).orderBy("level")
    upper_half_count = (
        F.sum(when(col("level") == 1, col("count")).otherwise(0)).over(running_window)
        + 1
    )
    estimated_random_count = 2 * (upper_half_count + sqrt(upper_half_count))
    precision = (
        estimated_random_count
        * (1 - F.pow(0.5, "level"))
        / F.sum("count").over(running_window)
    )
    return (
        matches.filter(col("level").isNotNull())
        .groupBy(*stratum_cols, "level")
        .agg(count_distinct("token_hash").alias("count"))
        .withColumn("false_share", 1 - precision)
        .filter(col("false_share") <= false_discovery_rate)
        .groupBy(*stratum_cols)
        .agg(F.max("level").alias("last_level"))
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping spans of the same kind, such as segments of one candidate."""
    key_cols = ["doc_id", "text_hash", "kind"]
    running_window = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_segment = F.max(struct(col("end") - col("start"), "p_value", "encoding"))
    return (
        matches.repartition("doc_id", "text_hash")
        .withColumn("reach", prev_max_end)
        .withColumn("span", count_if(col("start") >= col("reach")).over(running_window))
        .groupBy(*key_cols, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            longest_segment.alias("piece"),
        )
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "piece.encoding",
            "piece.p_value",
            "text_hash",
        )
    )
