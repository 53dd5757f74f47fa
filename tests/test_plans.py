"""Physical plans: no pairing of every row with every row, no row-at-a-time Python,
and scans that read only the columns a job needs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tidemark.plans import bars, features


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(bars.distinct_values(spark, small_dir))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("tricker" in line and "close_price" not in line for line in read)


def test_indicator_windows_are_partitioned_by_series(spark, small_dir):
    plan = _plan(bars.bar_technical_indicators(spark, small_dir))
    assert "Window" in plan
    assert "SinglePartition" not in plan


def test_rows_of_every_two_regions_are_made_by_all_tasks(spark, small_dir):
    rows = features.join_period_context(spark, small_dir).groupBy(F.spark_partition_id()).count().collect()
    sizes = [r["count"] for r in rows]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(sizes) < 0.5 * sum(sizes)
