"""Helpers for building test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba ce di fo gu ha ji ko lu ma né ñi op pu rü sa te".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "a b bounds bucket bytes component count digest first hits ids kept lane lines lot markup part"
    " payload row row_hash row_id seed site size speaker start toxic"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(n_changes, len(words))):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in [*CLASHING_NAMES, "odd.name"] if name not in df.columns]
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``.

    Extra columns with clashing names are included and must not affect results.
    """
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )
