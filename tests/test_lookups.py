"""Test that lookup tables are broadcast based on their measured size."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import lookups
from shelfcast.session import default_settings


@pytest.mark.parametrize(
    ("n_rows", "n_chars", "threshold", "is_broadcast"),
    [
        (10, 5, "1", True),
        (1000, 5, "1", False),
        (10, 5000, "1", False),
        (10, 5, "-1", False),
    ],
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, n_rows, n_chars, threshold, is_broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10_000)
    text_col = F.when(F.col("id") > 0, F.repeat(F.lit("x"), n_chars))
    lookup_df = spark.range(n_rows).withColumn("text", text_col)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        spark.range(5000).join(lookups.broadcast_if_small(lookup_df), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
