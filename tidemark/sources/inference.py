"""Reading a folder of CSV files whose column types nobody declared.

Files of one folder may disagree: a column that holds numbers in most files may hold a
stray word in one. Every value is looked at, in one pass over all files, and the counts show
which file keeps a column from being a number or a date.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_text_date
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.files import path_within

KINDS = ("number", "date", "text")
_NUMBER = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity|-Infinity)\z"


class InferredFolder(NamedTuple):
    """The folder as one typed table, and what its types rest on."""

    table: DataFrame
    report: DataFrame


def value_kind(value: Column) -> Column:
    """``number``, ``date`` or ``text`` for a trimmed value; null for an empty one."""
    value = F.trim(value)
    return (F.when(value == "", None).when(value.rlike(_NUMBER), "number")
            .when(parse_text_date(value).isNotNull(), "date").when(value.isNotNull(), "text"))


def _common_kind(counts: list[Column]) -> Column:
    """The only kind with a count above 0; ``text`` for several, null for none."""
    seen = F.filter(F.array(*[F.when(n > 0, F.lit(kind)) for n, kind in zip(counts, KINDS, strict=True)]), lambda kind: kind.isNotNull())
    return F.when(F.size(seen) == 1, seen[0]).when(F.size(seen) > 1, "text")


def infer_folder(spark: SparkSession, folder: str) -> InferredFolder:
    """All CSV files under ``folder``, with a heading line each, typed by what their values are.

    The report has a row per file and column: how many values are numbers, dates and other
    text, the file's ``kind`` and the ``folder_kind`` over all files. A column is a double if
    all its values are numbers, a date if all are dates, otherwise text (also when it is
    empty everywhere). A missing folder is an error, and so is a file with other headings.
    """
    ensure_checkpoint_dir(spark)
    raw = spark.read.options(header=True, inferSchema=False, enforceSchema=False, recursiveFileLookup=True, multiLine=True,
                             escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    names = raw.columns
    kinds = raw.select(path_within(folder).alias("source_file"), *[value_kind(F.col(f"`{c}`")).alias(f"k{i}") for i, c in enumerate(names)])
    counts = kinds.groupBy("source_file").agg(*[F.count(F.when(F.col(f"k{i}") == kind, 1)).alias(f"{kind}{i}")
                                                for i in range(len(names)) for kind in KINDS])
    per_column = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), *[F.col(f"{kind}{i}").alias(f"n_{kind}") for kind in KINDS])
                                    for i, c in enumerate(names)]))
    report = counts.select("source_file", per_column).withColumn("kind", _common_kind([F.col(f"n_{kind}") for kind in KINDS])).checkpoint()
    totals = report.groupBy("column").agg(*[F.sum(f"n_{kind}").alias(f"n_{kind}") for kind in KINDS])
    folder_kinds = totals.select("column", _common_kind([F.col(f"n_{kind}") for kind in KINDS]).alias("folder_kind"))
    found = {r["column"]: r["folder_kind"] for r in folder_kinds.collect()}

    def typed(name: str) -> Column:
        value = F.col(f"`{name}`")
        if found.get(name) == "number":
            value = F.trim(value).try_cast("double")
        elif found.get(name) == "date":
            value = parse_text_date(F.trim(value))
        return value.alias(name)

    return InferredFolder(raw.select(*map(typed, names)), report.join(folder_kinds, "column").select(
        "source_file", "column", *[f"n_{kind}" for kind in KINDS], "kind", "folder_kind"))
