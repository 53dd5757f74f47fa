"""Stores that replace keys as a whole, and folders of files without declared types."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tidemark.plans.publishing import pair_rate_store, publish
from tidemark.sources.inference import infer_folder
from tidemark.tables import SCHEMAS

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])


def rows_of(store):
    return sorted(map(tuple, store.read().collect()), key=str)


def test_publishing_replaces_only_pairs_that_arrived(spark, scratch):
    def landed(*rows):
        return spark.createDataFrame([("f", "v", t, d, 1.0, 9.0, 0.5, c, dt.datetime(2021, 1, 9)) for t, d, c in rows], SCHEMAS["fx_bars"])

    first, second = [("GBPUSD", "2021/1/4", 1.0), ("USDJPY=X", "2021/1/4", 3.0)], [("gbpusd", "2021/1/5", 2.0), ("EURUSD", "N/A", 1.0), ("X", "2021/1/5", 1.0)]
    store = pair_rate_store(spark, f"{scratch}/rates")
    publish(store, landed(*first), landed(*first), 2021)
    for _ in range(2):  # repeating a round changes nothing
        publish(store, landed(*first, *second), landed(*second), 2022)
        assert rows_of(store) == [("GBPUSD", 2021, 1, 2, 1.5, 2022), ("USDJPY", 2021, 1, 1, 3.0, 2021)]
    publish(store, landed(*second[1:]), landed(("GBPUSD", "bad", 1.0)), 2023)
    assert rows_of(store) == [("USDJPY", 2021, 1, 1, 3.0, 2021)]


def test_files_that_disagree_about_types(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    with open(f"{scratch}/in/a.csv", "w") as fh:
        fh.write('day,price,note,empty,size\n2021/1/4, 1.5 ,x,,1\n2021-02,-Infinity,"two\nlines",,2\n,NaN,,,.\n')
    with open(f"{scratch}/in/sub/b.csv", "w") as fh:
        fh.write('day,price,note,empty,size\n2021/2/30,1e3,7,,3\n')
    with open(f"{scratch}/in/sub/c.csv", "w") as fh:
        fh.write('day,price,note,empty,size\n')
    found = infer_folder(spark, f"{scratch}/in")
    report = {(r.source_file, r["column"]): (r.n_number, r.n_date, r.n_text, r.kind, r.folder_kind) for r in found.report.collect()}
    assert report == {
        ("a.csv", "day"): (0, 2, 0, "date", "text"), ("sub/b.csv", "day"): (0, 0, 1, "text", "text"),
        ("a.csv", "price"): (3, 0, 0, "number", "number"), ("sub/b.csv", "price"): (1, 0, 0, "number", "number"),
        ("a.csv", "note"): (0, 0, 2, "text", "text"), ("sub/b.csv", "note"): (1, 0, 0, "number", "text"),
        ("a.csv", "empty"): (0, 0, 0, None, None), ("sub/b.csv", "empty"): (0, 0, 0, None, None),
        ("a.csv", "size"): (2, 0, 1, "text", "text"), ("sub/b.csv", "size"): (1, 0, 0, "number", "text")}
    assert [t for _, t in found.table.dtypes] == ["string", "double", "string", "string", "string"]
    assert {r.price for r in found.table.collect() if r.price == r.price} == {1.5, float("-inf"), 1000.0}
    assert "two\nlines" in {r.note for r in found.table.collect()}
    with pytest.raises(AnalysisException):
        infer_folder(spark, f"{scratch}/missing")
