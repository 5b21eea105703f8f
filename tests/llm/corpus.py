"""Synthetic edge-case documents and corpus test helpers."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.small_tables import create_small_dataframe

_COLUMNS = {
    "documents": {
        "doc_id": "i8",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "i8",
    },
    "labels": {"doc_id": "i8", "quality": "i4"},
    "benchmark": {"item_id": "i8", "text": "str"},
    "pages": {"page_id": "i8", "url": "str", "html": "str"},
    "conversations": {"conv_id": "i8", "turn": "i8", "role": "str", "text": "str"},
}
_SYLLABLES = "ka lo mi ren tu sa vi nor el da po shi".split()


def prose(n_words: int, seed: int = 0) -> str:
    """Generate reproducible sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize()
        for start in range(0, n_words, 11)
    )
    return ". ".join(sentences) + "."


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "One"),
    (5, "two  WORDS"),
    (
        6,
        "It's ÉCOLE, e\u0301cole and ΟΔΟΣ İ ß\u00a0x\u2003y\x1cz\x85 😀👍🏽 漢字かな 12,5% \x00 end",
    ),
    (7, "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>"),
    (8, "the same row twice"),
    (8, "the same row twice"),
    (8, "the same id with another text"),
    (None, "a row without an id"),
    (9, "a" * 20_000),
    (10, "again " * 300),
    (11, prose(30_000)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables. Omitted tables are empty and missing columns are null."""
    for name, columns in _COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_rows = zip(*(column.to_pylist() for column in actual.toArrow().columns))
    assert sorted(actual_rows, key=repr) == sorted(map(tuple, expected), key=repr)


def assert_jvm_only_plan(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
