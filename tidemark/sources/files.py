"""Delimited-file readers and writers at the edges of the jobs.

Between stages the jobs keep Parquet; text formats appear only where a report or an
export needs them. Every reader takes an explicit schema, so no scan is spent on
inference and a changed layout fails instead of shifting columns; files without declared
types go through :mod:`tidemark.sources.inference`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = r"\N"

# Keep blanks at the ends of fields, quote with '"' escaped by doubling, let quoted
# fields span lines, and write null as \N, so that null and the empty string read back
# apart. Text that begins with a backslash is written with one more, so that a text \N
# isn't taken for null.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": NULL_TOKEN}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True}


def path_within(folder: str) -> F.Column:
    """The path of the file a row was read from, relative to ``folder``."""
    # The reader gives an encoded address, in which a plus sign stands for itself.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(address, "^[A-Za-z0-9]+:(//[^/]*)?", "")
    return F.substring(path, len(urlparse(folder).path.rstrip("/")) + 2, 1 << 20)


def _change_text(df: DataFrame, change: Callable[[F.Column], F.Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def _mark_text(c: F.Column) -> F.Column:
    return F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(c)


def _unmark_text(c: F.Column) -> F.Column:
    return F.when(F.startswith(c, F.lit("\\\\")), F.substring(c, 2, 1 << 30)).otherwise(c)


def read_csv_positional(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                        sep: str = ",") -> DataFrame:
    """What ``sink_csv`` wrote without a header; columns are named by position from ``schema``."""
    return _change_text(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(
        paths if isinstance(paths, str) else list(paths), sep=sep, header=False, mode="PERMISSIVE"), _unmark_text)


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """What ``sink_csv`` or ``sink_csv_single`` wrote with a header."""
    return _change_text(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path, sep=sep, header=True), _unmark_text)


def sink_csv_single(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Overwrite ``path`` with one CSV file with a header, sorted by ``order``.

    For report-sized results only: all rows pass through one task.
    """
    (_change_text(df.repartition(1).sortWithinPartitions(*order), _mark_text)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path, header=True))


def sink_csv(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write part files of quoted CSV; fields holding the separator or quotes are quoted.

    Empty strings are written as ``""`` and nulls as ``\\N``, so they read back apart.
    """
    _change_text(df, _mark_text).write.mode("overwrite").options(**CSV_OPTIONS).csv(path, sep=sep, header=header)


def _escape(c) -> F.Column:
    # Backslash first, so that the escapes added next are not themselves escaped.
    s = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (("\n", "\\n"), ("\r", "\\r"), ("\x01", "\\001")):
        s = F.replace(s, F.lit(raw), F.lit(esc))
    return s


def _unescape(c) -> F.Column:
    # Escaped backslashes part the text, so that what follows one isn't taken for an escape.
    def plain(part: F.Column) -> F.Column:
        for raw, esc in (("\n", "\\n"), ("\r", "\\r"), ("\x01", "\\001")):
            part = F.replace(part, F.lit(esc), F.lit(raw))
        return part

    return F.array_join(F.transform(F.split(c, r"\\\\", -1), plain), "\\")


def _as_text(df: DataFrame, name: str, dtype: T.DataType) -> F.Column:
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.TimestampType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.coalesce(_escape(text), F.lit(NULL_TOKEN))


def sink_delimited(df: DataFrame, path: str, sep: str = "\x01") -> None:
    """Headerless text part files, one line per row, fields joined by ``sep``.

    Hive's text layout: null is ``\\N``, empty strings stay empty, and backslash, line
    breaks and the separator inside a field are escaped, so any row reads back intact.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    line = F.concat_ws(sep, *[_as_text(df, f.name, f.dataType) for f in df.schema.fields])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\x01") -> DataFrame:
    """Read what ``sink_delimited`` wrote, typed by ``schema``."""
    parts = F.split(F.col("value"), sep if sep not in r"\.^$|?*+()[]{}" else "\\" + sep, -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = parts[i]
        text = F.when(raw != F.lit(NULL_TOKEN), _unescape(raw))
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(text, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    return spark.read.text(path).select(*cols)


def transcode_delimited(spark: SparkSession, src: str, dst: str, schema: T.StructType,
                        from_sep: str = "\x01", to_sep: str = ",") -> DataFrame:
    """Rewrite ``sink_delimited`` files as quoted CSV and return the CSV read back."""
    sink_csv(read_delimited(spark, src, schema, from_sep), dst, sep=to_sep, header=True)
    return read_csv_with_header(spark, dst, schema, sep=to_sep)
