"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

Very common and very rare terms are uninformative, so the lexicon only includes terms within a
range of inverse document frequency (IDF). A signature is the hash of a document's sorted, distinct
terms from one lexicon. Changing a single term changes the hash, so additional signatures use random
subsets of the lexicon that an edit may not affect. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stayframe.llm.batches import column, text_or_empty
from stayframe.llm.scratch import broadcast_if_small, store

# Fraction of the lexicon sampled for each signature. Large subsets tolerate only minor edits,
# while smaller ones can still match when much of a long text has been rewritten.
LEXICON_SHARES = (
    1,
    *[2 / 3] * 3,
    *[1 / 4] * 6,
    *[1 / 16] * 8,
    *[1 / 64] * 8,
    *[1 / 256] * 6,
)

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def build_lexicon(
    docs: DataFrame,
    text_col: str = "text",
    min_idf: float = math.log(10),
    max_idf: float = math.log(5000),
) -> DataFrame:
    """Return the hashes of the terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(documents / documents with the term)``. Terms are lowercased runs of letters and
    digits. Texts are deduplicated first, so exact duplicates cannot push their own terms out of
    the range. Null texts are treated as empty. Regardless of corpus size, the lexicon has at most
    ``exp(max_idf)`` times as many terms as the average document. Empty input gives no terms.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    num_docs = texts.select(xxhash64("text")).distinct().count()
    idf = log(lit(num_docs) / col("count"))
    doc_terms = texts.distinct().select(
        explode(_extract_term_hashes(col("text"))).alias("term")
    )
    lexicon = doc_terms.groupBy("term").count().filter(idf.between(min_idf, max_idf))
    return store(lexicon.select("term"))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    fractions: Sequence[float] = LEXICON_SHARES,
) -> DataFrame:
    """Return each document's ``keys`` and ``signatures``, one signature per lexicon fraction.

    A signature is null if the document has no terms in that subset. The first signature instead
    falls back to the text hash, so texts without lexicon terms match only their exact duplicates.
    Null texts are treated as empty, and texts are never truncated. Rows with the same keys and
    text are deduplicated, null keys compare equal, and other columns are ignored.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    texts = docs.select(*map(column, keys), text_or_empty(text_col)).toDF(
        *key_aliases, "text"
    )
    postings = texts.withColumn("text_hash", xxhash64("text")).select(
        *key_aliases,
        "text_hash",
        posexplode_outer(_extract_term_hashes(col("text"))).alias("place", "candidate"),
    )
    # Keep each document's first row even if it is unmatched, so that no document is dropped.
    terms_by_doc = (
        postings.join(
            broadcast_if_small(lexicon), col("candidate") == col("term"), "left"
        )
        .filter(col("term").isNotNull() | (coalesce("place", lit(0)) == 0))
        .groupBy(*key_aliases, "text_hash")
        .agg(sort_array(array_distinct(collect_list("term"))).alias("terms"))
    )
    first, *rest = [
        _signature(seed, fraction) for seed, fraction in enumerate(fractions)
    ]
    signatures = array(coalesce(first, "text_hash"), *rest)
    return terms_by_doc.select(*key_aliases, signatures).toDF(*keys, "signatures")


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of signatures that match, ignoring positions where both are null."""
    matches = array_compact(
        zip_with(
            left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
        )
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(matches)


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a colon-separated hex string."""
    return lower(array_join(transform(signatures, lambda value: F.hex(value)), ":", ""))


def _extract_term_hashes(text: Column) -> Column:
    terms = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def _signature(seed: int, fraction: float) -> Column:
    max_hash = math.ceil(fraction * 2**32) - 2**31 - 1
    subset = F.filter("terms", lambda term: F.hash(term, lit(seed)) <= max_hash)
    empty_hash = xxhash64(array().cast("array<long>"))
    # Wrap the hash in an array to evaluate it once; NULLIF would evaluate it twice.
    return get(array_remove(array(xxhash64(subset)), empty_hash), 0)
