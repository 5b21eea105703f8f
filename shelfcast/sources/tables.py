"""Read and validate the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import tune_partitions_for_input, enable_skew_join_optimization
from shelfcast.sources.schemas import DOUBLE, INPUT_TABLES
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.storage import get_size_in_bytes, exists


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, replacing NaN with null."""
    path = table_path(data_dir, name)
    enable_skew_join_optimization(spark)
    if exists(spark, path):
        tune_partitions_for_input(spark, get_size_in_bytes(spark, path))
    return nan_to_null(spark.read.schema(INPUT_TABLES[name]).parquet(path))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    if exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_small_dataframe(spark, [], INPUT_TABLES[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def check_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate schemas, raising ``SchemaError`` with all mismatches. Extra columns are allowed."""
    errors = []
    for name in names:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in INPUT_TABLES[name]:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in double_columns}
    )
