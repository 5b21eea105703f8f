"""Read and write CSV tables with headers, round-tripping strings and nulls exactly."""

import uuid
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.session import run_concurrently
from shelfcast.sources.schemas import FACTS, INT, LONG, TEXT
from shelfcast.sources.tables import nan_to_null

# RFC 4180 quoting with no whitespace trimming. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# External files may use any line ending. A malformed record fails the job.
_EXTERNAL_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Limit file size: fields may contain line breaks, so the files are not splittable.
_ROWS_PER_FILE = 1_000_000

# The files are not splittable anyway, so gzip does not reduce parallelism.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

MISSING_MARKERS = ("", "NA", "NaN")


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Write CSV files with headers, optionally gzipped, overwriting ``path``."""
    writer = rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    (writer.options(**_GZIP_OPTIONS) if compress else writer).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header, failing if the header or a value does not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        # Use a unique null sentinel so that only unquoted empty fields are read as null.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )


def read_fact_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read all rows of an external fact table, with every fact column except ``obs_id``."""
    return read_external_csv(spark, path, FACTS[1:], multi_line)


def read_fact_csv_verbatim(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_fact_csv``, but preserve ``NA`` and ``""`` in string columns.

    Only unquoted empty fields become null strings. Large files are split across tasks unless
    an initial scan finds quoted line breaks.
    """
    raw_df = spark.read.options(
        **_EXTERNAL_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    ).csv(path, multiLine=has_quoted_line_breaks(spark, path))
    columns = (
        field.name if field.dataType == TEXT else _cast_field(field)
        for field in FACTS[1:]
    )
    return nan_to_null(raw_df.select(*columns))


def read_external_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read an external CSV, selecting columns by header name and casting them to ``schema``.

    Large files are split across tasks unless ``multi_line`` is set to allow quoted line breaks.
    """
    raw_df = spark.read.options(**_EXTERNAL_CSV_OPTIONS).csv(path, multiLine=multi_line)
    return raw_df.select(*map(_cast_field, schema))


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline CSV records by checking for lines with an odd number of quotes."""
    n_quotes = F.regexp_count("value", F.lit('"'))
    return spark.read.text(path).filter(n_quotes % 2 == 1).count() > 0


def missing_to_null(column: Column) -> Column:
    """Replace the missing-value markers used by external tools with null."""
    return F.when(~column.isin(*MISSING_MARKERS), column)


def publish_csv(rows: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Write ``rows`` as CSV and read them back."""
    write_csv(rows, path, compress)
    return read_csv(rows.sparkSession, path, rows.schema)


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str, compressed: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<folder>/<name>`` using ``publish_csv``."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = {
        name: partial(publish_csv, rows, f"{folder}/{name}", name in compressed)
        for name, rows in tables.items()
    }
    return run_concurrently(spark, write_actions)


def _cast_field(field: StructField) -> Column:
    value = missing_to_null(F.col(field.name))
    if field.dataType in (INT, LONG):
        # External tools write integers as floats (12.0) when the column contains nulls.
        integer_text = F.regexp_replace(field.name, r"\.0$", "")
        value = F.when(F.col(field.name).contains("."), integer_text).otherwise(value)
    return value.cast(field.dataType).alias(field.name)
