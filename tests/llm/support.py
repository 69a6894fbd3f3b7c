"""Synthetic documents and helpers for the text operator tests."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [None, "", " ", "\n\t", "a", "\x00", "Ünïcödé 梦 🙂", "x" * 3_000]

# Names that the operators use for their own intermediate columns, and one that needs quoting.
CLASHING_NAMES = [
    "key",
    "salt",
    "position",
    "rank",
    "label",
    "count",
    "start",
    "host",
    "template",
    "tile",
    "a.b",
]


def documents(spark, texts):
    """Create a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghéñß", k=rng.randint(1, 7))) for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with random words."""
    words = text.split(" ")
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[position] = word
    return " ".join(words)
