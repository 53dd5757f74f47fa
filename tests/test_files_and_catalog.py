"""Exports, catalog tables and feed matching on small invented inputs."""

import datetime as dt

from pyspark.sql import types as T
from tidemark.sources.files import sink_delimited, transcode_delimited

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("note", T.StringType()),
                       T.StructField("day", T.DateType()), T.StructField("value", T.DoubleType())])


def test_delimited_export_round_trips_awkward_text(spark, scratch):
    rows = [
        ("plain", "", dt.date(2020, 1, 1), 1.5),
        ("comma, inside", None, None, None),
        ('quote "here"', "back\\slash", dt.date(2024, 12, 31), -0.0001),
        ("line\nbreak", "ctrl\x01char", dt.date(2021, 2, 28), 4.6e11),
        ("tab\there", "  padded  ", dt.date(2022, 6, 30), 0.0),
        ("\\N", "\\\\N", None, None),
        ("null\x00byte", "\\n \\\\001 \\", None, 1.0),
        ("\\", None, None, None),
        ("plain", "", dt.date(2020, 1, 1), 1.5),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    sink_delimited(df, f"{scratch}/hive", "\x01")
    back = transcode_delimited(spark, f"{scratch}/hive", f"{scratch}/csv", SCHEMA, "\x01", ",")
    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)
