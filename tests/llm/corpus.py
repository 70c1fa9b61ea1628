"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi nu pe ra si to vu ze bé dö".split()
_FUNCTION_WORDS = "the of and to in a is it".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "original row key lines line content range batch score features label probability node ids "
    "length tree host path best options found"
).split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)

    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return (
        " ".join(
            make_word() + "." * (rng.random() < 0.1) for _ in range(words)
        ).capitalize()
        + "."
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame over a few partitions, plus ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], "int64")
    texts = pa.array([text for _, text in rows], "str")
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
