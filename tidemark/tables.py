"""Raw input tables: names and explicit schemas.

Every job reads its inputs with these schemas, and first compares their names with the
file's, so a changed upstream layout fails loudly instead of giving nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, I = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "fx_bars": _schema(("source_file", S), ("venue", S), ("tricker", S), ("dateinfo", S),
                       ("open_price", D), ("high_price", D), ("low_price", D), ("close_price", D),
                       ("loaded_at", TS)),
    "currency_regions": _schema(("ccy_code", S), ("region", S), ("country_code", S)),
    "policy_obs": _schema(("region", S), ("data_type", S), ("interest_rate_type", S), ("frequency", S),
                          ("unit", S), ("dateinfo", S), ("datavalue", D)),
    "macro_obs": _schema(("region", S), ("indicator_type", S), ("indicator_name", S), ("frequency", S),
                         ("dateinfo", S), ("datavalue", S)),
    "wdi_annual": _schema(("series_name", S), ("series_code", S), ("country_name", S), ("country_code", S),
                          ("yr2020", D), ("yr2021", D), ("yr2022", D), ("yr2023", D), ("yr2024", D)),
    "series_feed": _schema(("feed_file", S), ("obs_date", S), ("obs_value", S)),
    "series_catalog": _schema(("file_stem", S), ("series_id", S), ("region", S), ("indicator", S),
                              ("frequency", S)),
    "label_aliases": _schema(("variant", S), ("canonical", S)),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema; a missing column is an error."""
    path = table_path(data_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
