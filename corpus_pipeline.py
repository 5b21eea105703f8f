"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, pii, quality, simhash
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.inputs import default_tokenizer_file, read_corpus_table
from shelfcast.llm.jobs import QUALITY_THRESHOLD
from shelfcast.sources.storage import materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low nearest-neighbor quality score or with null or blank text."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~quality.is_held_out("doc_id")
    )
    model = quality.fit_quality_model(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )
    scored_df = quality.score_quality(_pack_metadata(docs), model)
    return _unpack_metadata(scored_df.filter(F.col("score") >= QUALITY_THRESHOLD))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    checked_df = find_contamination(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(checked_df.filter(F.size("hit_words") == 0))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed."""
    redacted_df = pii.redact(_pack_metadata(docs).withColumn("original", F.col("text")))
    if "n_chars" in docs.columns:
        is_changed = F.col("text") != F.col("original")
        n_chars = F.when(is_changed, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        redacted_df = redacted_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_metadata(redacted_df)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and the SHA-256 of its decoded text."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), default_tokenizer_file(), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and deleted once the next
    stage's output has been written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack the columns other than ``text`` into a struct so operators cannot overwrite them."""
    metadata = F.struct("*").withField("text", F.lit(""))
    return docs.select("text", metadata.alias("others"))


def _unpack_metadata(df: DataFrame) -> DataFrame:
    """Restore the columns packed by ``_pack_metadata``, keeping the current ``text``."""
    row_struct = F.col("others").withField("text", F.col("text"))
    return df.select(row_struct.alias("row")).select("row.*")
