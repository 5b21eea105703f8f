"""Data ingestion: validation, quarantine, upserts and incremental aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_day, utc_midnight
from shelfcast.operators import quality
from shelfcast.operators.dedup import get_latest_reports, get_latest_per_key
from shelfcast.operators.groups import with_group_aggregates
from shelfcast.operators.periods import totals_by_product_and_month
from shelfcast.operators.selection import with_file_position
from shelfcast.plans.inputs import FACT_INPUTS, load_fact_inputs, load_observations
from shelfcast.sources.csv_files import read_external_csv
from shelfcast.sources.feed import parse_feed
from shelfcast.sources.schemas import DAILY_REPORT, FACTS, INPUT_TABLES, REPORT_KEY
from shelfcast.sources.storage import (
    exists,
    materialize,
    resolve_output_folder,
    publish_parquet,
)
from shelfcast.sources.stored_table import BatchLog, StoredTable
from shelfcast.sources.tables import check_tables, read_table, table_path


def import_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Turn ``observations.csv``, ``products.csv`` and ``suppliers.csv`` into the input tables.

    If ``observations.csv`` is a whole fact table, the other two may be missing: products and
    suppliers then get the attributes of their last row in it.

    Every row is kept and counts as received the next day. Ids rise with the name of the file and
    the place in it, so a later correction wins, and copies share the id of the last of them.
    Returns the observations.
    """
    folder = resolve_output_folder(spark, output_dir)
    source_path = f"{data_dir}/observations.csv"
    master_paths = {
        name: f"{data_dir}/{name}.csv" for name in ("products", "suppliers")
    }
    has_master_data = all(exists(spark, path) for path in master_paths.values())
    raw_df = read_external_csv(
        spark, source_path, DAILY_REPORT if has_master_data else FACTS[1:], multi_line
    )
    numbered_df = with_file_position(raw_df, "number")

    for name, path in master_paths.items():
        schema = INPUT_TABLES[name]
        if has_master_data:
            table = read_external_csv(spark, path, schema, multi_line=True)
        else:
            key, *non_key_columns = schema.names
            attributes = [
                c
                for c in non_key_columns
                if c in FACTS.names and c not in DAILY_REPORT.names
            ]
            table = get_latest_per_key(
                numbered_df.dropna(subset=key), [key], ["number"], attributes
            ).to(schema)
        publish_parquet(table, table_path(folder, name))

    reports = numbered_df.select(
        F.struct(*DAILY_REPORT.names).alias("report"), "number"
    )
    observations = with_group_aggregates(
        reports, ["report"], obs_id=F.max("number")
    ).select(
        "obs_id",
        "report.*",
        utc_midnight(F.date_add("report.date", 1)).alias("received_at"),
    )
    return publish_parquet(observations, table_path(folder, "observations"))


def load_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw CSV lines from warehouse exports and quarantine invalid records.

    Writes ``feed_rows`` and ``feed_quarantine``, and returns all records with an ``is_valid`` flag.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = materialize(parse_feed(read_table(spark, data_dir, "feed_lines")))
    valid_df = records.filter("is_valid").select("line_id", *DAILY_REPORT.names)
    invalid_df = records.filter(~F.col("is_valid")).select(
        "line_id", "file_name", "line", "reason"
    )
    publish_parquet(valid_df, f"{folder}/feed_rows")
    publish_parquet(invalid_df, f"{folder}/feed_quarantine")
    return records.select("line_id", "is_valid", *DAILY_REPORT.names)


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate, restated, unmatched, incomplete and negative reports per warehouse.

    Fails if a table does not match its declared schema. Observations that would be silently dropped
    from the fact table are written to ``rejected_observations`` with their rejection reasons.
    """
    check_tables(spark, data_dir, *FACT_INPUTS)
    flagged = quality.with_quality_flags(*load_fact_inputs(spark, data_dir))
    quarantine_path = (
        f"{resolve_output_folder(spark, output_dir)}/rejected_observations"
    )
    publish_parquet(quality.get_rejected_observations(flagged), quarantine_path)
    return quality.summarize_quality_by_warehouse(flagged)


def merge_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid feed rows into ``current_reports``: one row per product, warehouse and day.

    The table is initialized from the observations if it does not exist. The merge is idempotent
    and rewrites only the month partitions present in the feed.
    """
    value_columns = [name for name in DAILY_REPORT.names if name not in REPORT_KEY]
    initial_df = get_latest_reports(load_observations(spark, data_dir), *value_columns)
    initial_df = initial_df.withColumn("origin", F.lit("stored"))
    path = f"{resolve_output_folder(spark, output_dir)}/current_reports"
    table = StoredTable(spark, path, initial_df.schema, REPORT_KEY, by_month_of="date")
    table.write("observations", initial_df)

    valid_df = materialize(
        parse_feed(read_table(spark, data_dir, "feed_lines"))
    ).filter("is_valid")
    updates = get_latest_per_key(valid_df, REPORT_KEY, ["line_id"], value_columns)
    table.upsert(
        f"feed-{len(table.batches())}", updates.withColumn("origin", F.lit("feed"))
    )
    return table.read()


class MonthlyTotals:
    """Persisted monthly totals per product, backed by a report log partitioned by month.

    A restatement replaces a row counted in an earlier batch, so totals cannot simply be
    incremented. Instead, the products and months affected by a batch are recomputed from the log.
    """

    _MEASURES = ("demand", "inventory_level")
    _KEY = ("product_id", "month_end")

    def __init__(self, observations: DataFrame, folder: str) -> None:
        spark = observations.sparkSession
        reports = observations.select(
            *REPORT_KEY, "received_at", "obs_id", *self._MEASURES
        )
        totals = totals_by_product_and_month(reports)
        self.log = BatchLog(
            spark, f"{folder}/report_log", reports.schema, by_month_of="date"
        )
        self.totals = StoredTable(
            spark, f"{folder}/monthly_totals", totals.schema, self._KEY, "month_end"
        )

    def load(self, name: str, batch: DataFrame) -> None:
        """Load a batch of observations idempotently, resuming any incomplete earlier attempt."""
        if name in self.totals.batches():
            return
        self.log.write(name, batch.select(*self.log.schema.names).distinct())

        months = self.log.months_of(name)
        key = self.totals.key
        month_end = F.last_day("date")
        affected_keys = materialize(
            batch.withColumn("month_end", month_end).select(*key).distinct()
        )
        reports = self.log.read(months).withColumn("month_end", month_end)
        latest_reports = get_latest_reports(
            reports.join(affected_keys, key, "semi"), *self._MEASURES
        )
        unchanged_totals = self.totals.read(months).join(affected_keys, key, "anti")
        self.totals.write(
            name,
            unchanged_totals.unionByName(totals_by_product_and_month(latest_reports)),
        )


def incremental_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``monthly_totals`` incrementally, loading one batch of observations per arrival year.

    Batches are identified by year and row count, so a year with new rows is reloaded.
    """
    observations = load_observations(spark, data_dir)
    monthly = MonthlyTotals(observations, resolve_output_folder(spark, output_dir))
    arrival_year = F.year(utc_day("received_at"))
    for year, n_rows in sorted(observations.groupBy(arrival_year).count().collect()):
        start, end = (
            utc_midnight(F.expr(f"make_date({y}, 1, 1)")) for y in (year, year + 1)
        )
        batch = observations.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )
        monthly.load(f"{year}-with-{n_rows}-rows", batch)
    return monthly.totals.read()
