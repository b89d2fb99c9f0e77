"""Jobs that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding). Large outputs such as token ids are reported as digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    floor,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stayframe.llm import (
    bpe,
    fingerprints,
    language_id,
    mixing,
    near_duplicates,
    perplexity,
    pii,
    quality,
    search,
    secret_scan,
)
from stayframe.operators.joins import join_null_safe

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures using a lexicon built from the whole corpus."""
    documents = read_table(spark, data_dir, "documents")
    return fingerprints.fingerprint_documents(
        documents, fingerprints.build_lexicon(documents)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampled word count, with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(documents, mixing.cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a 3-word shingle similarity of at least 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        documents, shingle_words=3, threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the corpus."""
    held_out = _in_fold(1, of=5)
    scores = perplexity.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and language spans, training on 75% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language_id.train(documents.filter(~held_out))
    return language_id.identify_language(documents, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        _format_spans(col("lang_spans"), "lang").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on the labels of 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.train(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = col("quality_score")
    return quality.score(documents, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, after quantising to steps of 1/64."""

    def quantise(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        # FLOOR would turn NaN and infinity into integers. Very large doubles are already integral.
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    matches = search.top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
    return matches.withColumn("score", col("score").try_cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the known patterns, plus all spans.

    Each row gets the spans of its own text, even if its id is null or duplicated.
    """
    documents = read_table(spark, data_dir, "documents")
    pattern_kinds = list(secret_scan.SECRET_PATTERNS)
    kind_order = array_position(
        lit([*pattern_kinds, secret_scan.RANDOM_KIND]), col("kind")
    )
    span = struct("start", kind_order.alias("kind_order"), "kind", "end")
    findings = secret_scan.find_secrets(documents)
    join_keys = ["doc_id", "text_hash"]
    spans_by_doc = findings.groupBy(*join_keys).agg(
        sort_array(collect_list(span)).alias("found")
    )
    spans = coalesce("found", array())
    doc_keys = documents.select("doc_id", xxhash64("text").alias("text_hash"))
    joined = join_null_safe(doc_keys, spans_by_doc, join_keys, "left")
    return joined.select("doc_id", *_span_summary(spans, pattern_kinds))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(documents, keep=["doc_id"], packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the core kinds, plus all spans."""
    findings = pii.find_pii(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    return findings.select("doc_id", *_span_summary(col("pii"), core_kinds))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold`` out of ``of`` folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a digest of those kinds' spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]
