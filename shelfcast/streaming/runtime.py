"""Sources, sinks and settings shared by all streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.session import (
    get_core_count,
    default_settings,
    tune_partitions_for_input,
    enable_skew_join_optimization,
)
from shelfcast.sources.schemas import INPUT_TABLES
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.storage import (
    get_size_in_bytes,
    count_files,
    get_file_version,
    is_complete,
    is_file,
    materialize,
    resolve_output_folder,
    releasing_scratch,
    create_scratch_folder,
)
from shelfcast.sources.stored_table import BatchLog
from shelfcast.sources.tables import nan_to_null, read_table, table_path

# Number of micro-batches per backlog, regardless of size. Each batch is deduplicated against all
# earlier ids, so scaling the batch count with the backlog would make the cost quadratic.
_BATCHES = 3
_INPUT_BYTES_PER_STATE_PARTITION = 4 << 30

# An id's low six bits are its offset in a 64-bit bitmap word; the rest are the word index.
_WORD_SHIFT = 6
_LAST_BIT = 63

# RocksDB keeps aggregation state on executor disks rather than on the heap, and
# checkpoints only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamRun:
    """A single run of a streaming job that processes all available input and then stops.

    Progress and state are checkpointed in the output folder. A later run with the same folder
    resumes where this one finished or was interrupted.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = resolve_output_folder(spark, output_dir)
        self._queries: list[StreamingQuery] = []
        self._input_bytes: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table as a static DataFrame."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream that picks up new files.

        Micro-batches consume whole files, so a single-file table is first split into several.
        If a later run finds that the file was rewritten, it splits it again: new rows are
        ingested, and previously seen rows arrive as duplicates.
        """
        source_path = latest_path = table_path(self.data_dir, name)
        cores = get_core_count(self.spark)
        self._input_bytes[name] = get_size_in_bytes(self.spark, source_path)
        enable_skew_join_optimization(self.spark)
        tune_partitions_for_input(self.spark, self._input_bytes[name])
        if is_file(self.spark, source_path):
            latest_path = self.path(
                f"arrivals/{name}/{get_file_version(self.spark, source_path)}"
            )
            source_path = self.path(f"arrivals/{name}/*")
            if not is_complete(self.spark, latest_path):
                source_df = self.table(name)
                rows_per_file = math.ceil(source_df.count() / (_BATCHES * cores))
                source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    latest_path, "overwrite"
                )

        return nan_to_null(
            self._read(
                source_path, INPUT_TABLES[name], count_files(self.spark, latest_path)
            )
        )

    def without_copies(
        self, stream_df: DataFrame, id_column: str, name: str
    ) -> DataFrame:
        """Deduplicate the available input into table ``name``, then read that table as a stream."""
        seen_log = BatchLog(self.spark, self.path(name), stream_df.schema)
        self.take_in(
            stream_df,
            seen_log,
            lambda batch_name, batch_df: append_idempotently(
                seen_log, batch_name, batch_df, id_column
            ),
        )
        return self._read(
            seen_log.pattern(), stream_df.schema, len(seen_log.read().inputFiles())
        )

    def path(self, name: str) -> str:
        """Return the path of the stored table ``name``."""
        return f"{self.folder}/{name}"

    def append(self, stream_df: DataFrame, name: str) -> None:
        """Start appending ``stream_df`` to a Parquet table using Spark's exactly-once file sink."""
        self._start(
            stream_df.writeStream.format("parquet").option("path", self.path(name)),
            name,
        )

    def take_in(
        self,
        stream_df: DataFrame,
        table: BatchLog,
        write_batch: Callable[[str, DataFrame], None],
    ) -> None:
        """Run a stateless stream to completion, like ``for_each_batch`` but without staging."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if f"batch-{batch_id}" not in table.batches():
                job_session_df = create_small_dataframe(
                    self.spark, [], batch_df.schema
                ).unionByName(batch_df)
                with releasing_scratch(self.spark):
                    write_batch(f"batch-{batch_id}", job_session_df)

        self._start(
            stream_df.writeStream.foreachBatch(process_batch),
            table.path.rpartition("/")[2],
        )
        self.finish()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        table: BatchLog,
        write_batch: Callable[[str, DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Start calling ``write_batch(batch_name, batch_df)`` for each batch not yet in ``table``.

        Every batch is first staged in full, because streaming state is updated only for the rows
        that are evaluated. It is read back in the job's session, since the streaming session
        disables adaptive execution and therefore skew join optimization.
        """
        staging_path = f"{create_scratch_folder(self.spark)}/batch"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.write.parquet(staging_path, mode="overwrite")
            if f"batch-{batch_id}" not in table.batches():
                write_batch(
                    f"batch-{batch_id}",
                    self.spark.read.schema(batch_df.schema).parquet(staging_path),
                )

        name = table.path.rpartition("/")[2]
        self._start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            name,
        )

    def finish(self) -> None:
        """Wait for all queries to finish. If one query fails, the others are stopped."""
        try:
            for query in self._queries:
                query.awaitTermination()
        finally:
            for query in self._queries:
                query.stop()

    def _read(self, source_path: str, schema: StructType, n_files: int) -> DataFrame:
        files_per_batch = max(1, math.ceil(n_files / _BATCHES))
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(schema).parquet(source_path)

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        # The state partition count is permanently fixed when a query first starts, possibly
        # before the cluster has scaled up, so base it on input size as well as core count.
        partitions_by_size = (
            sum(self._input_bytes.values()) // _INPUT_BYTES_PER_STATE_PARTITION
        )
        partition_settings = {
            "spark.sql.shuffle.partitions": str(
                max(get_core_count(self.spark), partitions_by_size)
            )
        }
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        with default_settings(self.spark, _STATE_SETTINGS | partition_settings):
            self._queries.append(writer.trigger(availableNow=True).start())


def deduplicate_batch(
    batch_df: DataFrame, id_column: str, existing_df: DataFrame
) -> DataFrame:
    """Return one row per id, excluding ids already in ``existing_df``. Ids must be integers.

    Only ids are compared, packed into 64-bit bitmaps, and existing ids are filtered to the batch's
    id range. The full batch is shuffled only if the duplicate bitmaps are too large to broadcast.
    """
    ids = F.col(id_column).cast("bigint")
    duplicate_bitmaps = broadcast_if_small(
        materialize(_find_duplicate_bitmaps(batch_df, ids, existing_df))
    )

    def is_in_bitmap(bitmap: Column) -> Column:
        return (_word_index(ids) == F.col("_word")) & (
            _bit_mask(ids).bitwiseAND(bitmap) != 0
        )

    existing_bits = F.col("_known")
    duplicate_bits = F.col("_copied").bitwiseAND(F.bitwise_not(existing_bits))
    unique_df = batch_df.join(
        duplicate_bitmaps, is_in_bitmap(existing_bits.bitwiseOR(duplicate_bits)), "anti"
    )
    duplicates_df = batch_df.join(
        duplicate_bitmaps.filter(duplicate_bits != 0),
        is_in_bitmap(duplicate_bits),
        "semi",
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([id_column]))


def append_idempotently(
    table: BatchLog, batch_name: str, batch_df: DataFrame, id_column: str
) -> None:
    """Deduplicate and append ``batch_df``, unless ``batch_name`` is already committed."""
    if batch_name not in table.batches():
        table.write(batch_name, deduplicate_batch(batch_df, id_column, table.read()))


def _find_duplicate_bitmaps(
    batch_df: DataFrame, ids: Column, existing_df: DataFrame
) -> DataFrame:
    """Return bitmaps of the batch's ids already stored (``_known``) or repeated (``_copied``)."""
    word_index = _word_index(ids).alias("_word")
    id_bitmap = F.bit_or(_bit_mask(ids))
    # An id that occurs twice cancels out of the XOR. If that does not account for a word's row
    # count, some id occurs more than twice, so fall back to counting each id in that word.
    even_count_bits = id_bitmap.bitwiseXOR(F.bit_xor(_bit_mask(ids)))
    paired_bits = F.when(
        F.count("*") == F.bit_count(id_bitmap) + F.bit_count(even_count_bits),
        even_count_bits,
    )
    batch_bitmaps = materialize(
        batch_df.groupBy(word_index).agg(
            id_bitmap.alias("arrived"), paired_bits.alias("paired")
        )
    )
    fallback_words = broadcast_if_small(
        batch_bitmaps.filter(F.isnull("paired")).select("_word")
    )
    fallback_bitmaps = (
        batch_df.select(word_index, _bit_mask(ids).alias("bit"))
        .join(fallback_words, "_word", "semi")
        .groupBy("_word", "bit")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("_word")
        .agg(F.bit_or("bit").alias("counted"))
    )

    word_start = F.shiftleft("_word", _WORD_SHIFT)
    lower_bound, upper_bound = batch_bitmaps.agg(
        F.min(word_start), F.max(word_start) + _LAST_BIT
    ).first()
    existing_bitmaps = (
        existing_df.filter(ids.between(lower_bound, upper_bound))
        .groupBy(word_index)
        .agg(id_bitmap.alias("stored"))
    )
    existing_bits = F.zeroifnull("stored").bitwiseAND(F.col("arrived"))
    return (
        batch_bitmaps.join(existing_bitmaps, "_word", "left")
        .join(fallback_bitmaps, "_word", "left")
        .select(
            "_word",
            existing_bits.alias("_known"),
            F.coalesce("paired", "counted").alias("_copied"),
        )
        .filter((F.col("_known") != 0) | (F.col("_copied") != 0))
    )


def _word_index(ids: Column) -> Column:
    return F.shiftright(ids, _WORD_SHIFT)


def _bit_mask(ids: Column) -> Column:
    bit_offset = ids.bitwiseAND(_LAST_BIT).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
