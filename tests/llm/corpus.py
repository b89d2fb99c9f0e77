"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayframe.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables of three synthetic languages, two of which share a script.
SYLLABLES = {
    "ka": "ka ki ko ta to mi mu ra ri no".split(),
    "sch": "sch ung ber ent lich zu wer heit ö ß".split(),
    "zh": "жи ще но ва ст ко ля ру ми да".split(),
}

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    """Generate a text of ``num_words`` random words in a synthetic language."""
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_df_from_texts(spark: SparkSession, texts) -> DataFrame:
    """Create a document DataFrame with sequential IDs starting at 0."""
    return make_df_from_rows(spark, enumerate(texts))


def make_df_from_rows(spark: SparkSession, rows) -> DataFrame:
    """Create a document DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one with a dotted name."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
