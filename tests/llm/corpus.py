"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.runtime.storage import create_local_df

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = "key value hash holder row variant node digest _salt place order part pool size count home".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "1234 ?!",
    "one",
    "Ünï  cödé wörds\r\n",
    "nul\x00inside \x1c here",
    "😀 " * 3,
]


def generate_text(seed: object, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id`` and ``text``, plus columns that test for name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def assert_other_columns_preserved(result: DataFrame) -> None:
    assert {tuple(row) for row in result.select(COLLIDING_COLUMNS).collect()} == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }
