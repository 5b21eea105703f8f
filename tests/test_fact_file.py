"""Tests for analysing a fact CSV without IDs or master data."""

import pyarrow as pa
import pytest
from shelfcast.catalog import sql_definitions
from shelfcast.operators.selection import with_file_position
from shelfcast.plans.fact_file import fact_file_analysis
from shelfcast.session import default_settings
from shelfcast.sources.csv_files import read_fact_csv_verbatim
from shelfcast.sources.schemas import FACTS
from tests.support import collect_column, day

KEY = ("result", "item", "figure")
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


def write_facts(path, rows, line_end="\n"):
    """Write a fact CSV with a header and unescaped field values. Missing fields default to 1."""
    columns = FACTS.names[1:]
    records = (
        [({"date": day(0)} | row).get(column, 1) for column in columns] for row in rows
    )
    lines = (",".join(map(str, fields)) + line_end for fields in (columns, *records))
    path.write_text("".join(lines), encoding="utf-8", newline="")
    return str(path)


def query_expected_cells(connection, query_name, key_cols):
    table = connection.sql(sql_definitions()[query_name]).to_arrow_table()
    metric_cols = [
        f.name for f in table.schema if f.name not in key_cols and f.type != pa.string()
    ]
    return {
        (query_name, ".".join(str(row[column]) for column in key_cols), metric): row[
            metric
        ]
        for row in table.to_pylist()
        for metric in metric_cols
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("last", ["one line", "two\nlines"])
def test_csv_read_preserves_text_and_row_order(spark, tmp_path, line_end, last):
    parsed_by_raw = {
        "NA": "NA",
        '""': "",
        "": None,
        " a ": " a ",
        '"b,""c"""': 'b,"c"',
        f'"{last}"': last,
    }
    rows = [
        {"region": field, "demand": i}
        for i, field in enumerate(list(parsed_by_raw) * 50)
    ]
    write_facts(tmp_path / "a.csv", rows[:100], line_end)
    write_facts(tmp_path / "b.csv", rows[100:], line_end)
    with default_settings(spark, SMALL_SPLIT_SETTINGS):
        facts_df = read_fact_csv_verbatim(spark, str(tmp_path))
        assert (facts_df.rdd.getNumPartitions() > 2) == (last == "one line")
        numbered_df = with_file_position(facts_df, "obs_id")
    assert (
        collect_column(numbered_df, "obs_id")
        == collect_column(numbered_df, "demand")
        == list(range(300))
    )
    assert collect_column(numbered_df, "region") == list(parsed_by_raw.values()) * 50


def test_header_only_file_produces_null_statistics(spark, tmp_path):
    cells = fact_file_analysis(spark, write_facts(tmp_path / "facts.csv", [])).collect()
    assert [row.value for row in cells] == [None] * (56 + 8 * 4)
