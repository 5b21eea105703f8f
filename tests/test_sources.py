"""Test file readers and writers. All malformed lines and documents are synthetic."""

import csv
import datetime
import io
import json
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.dedup import get_latest_reports
from shelfcast.plans import ingest
from shelfcast.plans.inputs import load_facts
from shelfcast.session import default_settings
from shelfcast.sources import csv_files, storage
from shelfcast.sources.schemas import DAILY_REPORT, FACTS
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.tables import SchemaError
from tests.support import collect_by_key, collect_column, day, write_tables

VALID_FIELDS = dict(
    zip(DAILY_REPORT.names, "2024-02-29,A,S,W,North,1,2,3,4,0.5,6".split(","))
)


def make_csv_line(**overrides):
    return ",".join((VALID_FIELDS | overrides).values())


def make_edge_case_strings(count):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "\U0001f4e6",
        "N",
    ]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(count)]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    texts = [None, "", "NA", "null", '""', "x" * 50_000, *make_edge_case_strings(1000)]
    rows = [(text, i, i / 7 if i % 9 else None, text) for i, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, rows, "first string, at bigint, number double, last string"
    )
    round_trip_df = csv_files.publish_csv(df, str(tmp_path / "table"))
    assert list(map(tuple, round_trip_df.orderBy("at").collect())) == rows


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text(",".join(reversed(FACTS.names)) + "\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), FACTS).collect()


def write_fact_file(path, demands):
    """Write a fact CSV for product A from (day offset, demand) pairs; unset fields default to 1."""
    defaults = {name: "1" for name in FACTS.names[1:]} | {
        "product_id": "A",
        "unit_cost": "2.5",
    }
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, list(defaults))
        writer.writeheader()
        writer.writerows(
            defaults | {"date": day(offset), "demand": demand}
            for offset, demand in demands
        )


def test_single_fact_csv_is_scanned_in_parallel_and_fully_imported(spark, tmp_path):
    original, corrected = (
        [(offset, demand) for offset in range(200)] for demand in (10, 7)
    )
    write_fact_file(
        tmp_path / "observations.csv", original + corrected + corrected[:50]
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        scanned_df = csv_files.read_fact_csv(spark, f"{tmp_path}/observations.csv")
        assert scanned_df.select(F.spark_partition_id()).distinct().count() > 4
        imported_df = ingest.import_csv_tables(spark, str(tmp_path), str(tmp_path))

    assert (scanned_df.columns, len(scanned_df.collect())) == (FACTS.names[1:], 450)
    assert (
        imported_df.count(),
        len(collect_by_key(imported_df.distinct(), "obs_id")),
    ) == (450, 400)
    assert (
        collect_column(get_latest_reports(imported_df, "demand"), "demand", ["date"])
        == [7] * 200
    )
    assert collect_column(load_facts(spark, str(tmp_path)), "unit_cost") == [2.5] * 450


def test_materialize_result_deletes_intermediate_tables(spark):
    intermediate_files = []

    def compute():
        intermediate_df = storage.materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert storage.materialize_result(spark, compute).count() == 3
    assert intermediate_files and not any(
        storage.exists(spark, file) for file in intermediate_files
    )


def test_schema_mismatch_raises_schema_error(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    invalid_df = spark.range(1).select(F.col("id").alias("supplier_id"))
    invalid_df.write.parquet(f"{data_dir}/suppliers.parquet", mode="overwrite")
    with pytest.raises(
        SchemaError, match="supplier_id should be string but is bigint.*missing"
    ):
        ingest.data_quality_report(spark, data_dir)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        storage.get_shared_root(
            make_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(make_cluster_session({}))
