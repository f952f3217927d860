"""Helpers for building small test corpora from synthetic text."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id key count words fingerprint bytes number draw verdict host a.b".split()
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return all(
        row[name] == f"own {name}"
        for row in df.collect()
        for name in CONFLICTING_COLUMNS
    )


def documents(spark, rows) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with three partitions and extra columns to catch name collisions."""
    return with_conflicting_columns(
        create_df(spark, list(rows), "doc_id long, text string").repartition(3)
    )


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
