"""Synthetic text and edge-case DataFrames for testing the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

# Syllables for three synthetic languages; the first two share an alphabet.
SYLLABLES = {
    "aa": "ka ri to mu sen la pi ko ten ma su no".split(),
    "bb": "ark ist omp ult nes alp irk ont emt ams usk orn".split(),
    "cc": "ва ни ко ло ст ра ми те до ус пе ря".split(),
}

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' temporary columns, plus one containing a dot.
CONFLICTING_COLUMNS = "id row label draw key doc node bucket size salt count pattern terms new a.b".split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_texts_df(spark, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    """Return whether the columns added by :func:`add_conflicting_columns` are unchanged."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
