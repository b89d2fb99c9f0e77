"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages but the last preserve their input columns, including extra columns with any name.
Empty input produces empty output at every stage, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when, xxhash64

from stayframe.llm import bpe, language_id, mixing, near_duplicates, pii
from stayframe.llm.jobs import SOURCE_WEIGHTS, read_table
from stayframe.llm.scratch import MaterializedFrame

# Approximate minimum share of a document's letters that must belong to a single language.
MIN_LANGUAGE_SCORE = 0.5


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` is filled with
    the predicted language, and duplicate rows are kept or dropped together. If no row has both a
    label and letters, no language can be identified and the result is empty.
    """
    predictions = language_id.identify_language(
        _wrap_rows_in_struct(docs), language_id.train(docs), keep=["row"]
    )
    row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    accepted = predictions.filter(col("lang_score") >= MIN_LANGUAGE_SCORE)
    return accepted.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match at a similarity threshold of 0.8 on five-word shingles. Duplicate rows are
    kept once. Null or blank texts and rows without an id never match another document.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the redacted texts.

    All rows are kept, including duplicates. Rows with no detected PII or null text are unchanged.
    """
    scanned = pii.find_pii(_wrap_rows_in_struct(docs), keep=["row"], redact=True)
    length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    redacted = (
        col("row").withField("text", col("redacted")).withField("n_chars", length)
    )
    row = when(size("pii") > 0, redacted).otherwise(col("row"))
    return scanned.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match cyclic source weights of 5, 2 and 1.

    Copies keep their id. A null source is treated as a separate source, texts with no words are
    kept once, and ties are broken by a hash of the id. Duplicate rows are each sampled the same
    number of times.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates.

    ``lossless`` is true if the token ids decode to the original text. Null or empty texts produce
    no tokens. Only ``doc_id``, ``lang`` and ``source`` are retained from the input.
    """
    metadata_cols = ["doc_id", "lang", "source"]
    digest = xxhash64(coalesce("text", lit("")).cast("binary")).alias("digest")
    encoded = bpe.encode(
        docs.select(*metadata_cols, "text", digest), keep=[*metadata_cols, "digest"]
    )
    lossless = (xxhash64("decoded") == col("digest")).alias("lossless")
    return encoded.select(*metadata_cols, "n_tokens", "token_ids", lossless)


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_pii),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialized as Parquet in shared scratch space, so losing an executor does not
    recompute completed stages. A stage's files are deleted once the next stage has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = MaterializedFrame(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so operators can't overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))
