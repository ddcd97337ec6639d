"""Synthetic documents for testing the text operators."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "va", "né", "shi", "do", "pe", "gra", "ul"]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "row text_hash words n_rows tokens key range set_id n_words kept _group_doc_id".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random pseudo-words; the shorter words repeat frequently."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, blanks, duplicates, unusual characters and very long text."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 70)
    long_text = generate_text(rng, 60_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Alone"),
        (9005, "aLONE\n"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, generate_text(rng, 60)),
        (None, duplicate_text),
        (None, generate_text(rng, 55)),
        (None, None),
        (-9007, "Ünï 日本語の文 🙂🙂 no break  \u0085 wide \x00 \x1c nul İ"),
        (9008, long_text),
        (9009, "x" * 20_000),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test name collisions. Language and source default to null."""
    docs = spark.createDataFrame([(*row, None, None)[:4] for row in rows], SCHEMA)
    return docs.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def rows_of(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
