"""Access to the job inputs: corpus tables and the tokenizer file."""

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored schema, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_file() -> str:
    """Return the path of the 49,408-token word-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
