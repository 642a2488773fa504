"""Generators for small test corpora. All text and PII are synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

SYLLABLES = "ba de fi go hu ka lé mo nü pa ri so tu va ze".split()
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(SYLLABLES, repeat=size)
]
STOP_WORDS = "the of and to in is that for with".split()
INSULTS = "grubnik snarfle dolthead vexmouth".split()

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """
    row doc_order doc_digest count label cluster first node size draw origin weight zone spans features copy score
    term segment query rank code bands n_words kept ratio script
    """.split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        rng.choice(STOP_WORDS if rng.random() < 0.3 else VOCABULARY)
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int = 80) -> str:
    return " ".join(words(seed, n_words))


def replace_words(text: str, *positions: int, tag: int = 0) -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{tag}x{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def insert_insults(text: str, seed: int, insults=INSULTS) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from a dict or (ID, text) pairs, with extra columns to test name collisions."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return add_conflicting_columns(create_df(spark, "doc_id bigint, text string", rows))


def make_edge_case_texts(first_id: int, long_words: int = 120_000) -> dict:
    """Return null, empty, whitespace-only, punctuation-only, single-word and very long texts, keyed by ID."""
    return dict(
        enumerate([None, "", " \n\t", "?! --", "Öl\0", prose(-7, long_words)], first_id)
    )
