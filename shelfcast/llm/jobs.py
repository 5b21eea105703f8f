"""Jobs that apply each operator to a directory of corpus tables and return comparable results.

Large outputs are reported as digests, so that two runs or two releases can be compared row by
row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import bpe, html_extraction, pii, quality, simhash, token_files
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.inputs import default_tokenizer_file, read_corpus_table
from shelfcast.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from shelfcast.sources.storage import create_scratch_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
QUALITY_THRESHOLD = 0.5
END_OF_DOCUMENT = 1


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to language models."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover only pattern-matched spans; ``spans`` lists all of them.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the ids to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(
        docs, labels.filter(~quality.is_held_out("doc_id"))
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        quality.is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    return bpe.encode(
        _read_documents(spark, data_dir), tokenizer_file, with_decoded=True
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    weights = html_extraction.fit_block_classifier(pages)
    extracted = html_extraction.extract_main_text(pages, weights)
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ``token_files``, then read back a per-document index.

    Without ``output_dir`` the files are temporary and last only as long as the Spark application.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer_file())
    # Only the default tokenizer is known to drop whitespace.
    encode_by_word = tokenizer_file is None
    encoded = token_files.tokenize(
        _read_documents(spark, data_dir), tokenizer, encode_by_word
    )
    token_dir = f"{output_dir or create_scratch_folder(spark)}/token_files"
    token_files.write_token_files(
        encoded, token_dir, tokenizer.get_vocab_size(), END_OF_DOCUMENT
    )
    stored = token_files.read_token_files(spark, token_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark passage, and summarize the items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")


JOBS = (
    url_verdicts,
    main_texts,
    quality_scores,
    near_duplicate_groups,
    benchmark_overlap,
    personal_data,
    bpe_round_trip,
    token_file_index,
)
