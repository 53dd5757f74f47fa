"""Window operators over keyed, ordered series.

Every window is partitioned by the series keys, so the work spreads over series; frames
count rows, not days. Rolling statistics yield null until the frame holds ``n`` values.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-series functions run in Python workers; ship them by value so that executors need
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def series_window(keys: Sequence[str], order: Sequence[str] | str) -> WindowSpec:
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def lag_feature(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, value: str, out: str,
                n: int = 1) -> DataFrame:
    """Value of the ``n``-th previous row in order (not the previous calendar period)."""
    return df.withColumn(out, F.lag(value, n).over(series_window(keys, order)))


def trailing_std(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, value: str, out: str,
                 n: int = 4) -> DataFrame:
    """Sample standard deviation of the previous ``n`` rows, excluding the current one.

    Partial frames count; fewer than two values give null.
    """
    w = series_window(keys, order).rowsBetween(-n, -1)
    return df.withColumn(out, F.when(F.count(value).over(w) >= 2, F.stddev_samp(value).over(w)))


def rolling(value: str, w: WindowSpec, n: int, fn) -> Column:
    """``fn`` over the current row and the ``n - 1`` before it, null until ``n`` rows exist."""
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(F.lit(1)).over(frame) >= n, fn(value).over(frame))


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, columns: Sequence[str],
                 reset_by: Sequence[str] = ()) -> DataFrame:
    """Carry the last non-null value forward; ``reset_by`` columns restart the carry (e.g. year)."""
    w = series_window([*keys, *reset_by], order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def ewma(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, value: str, out: str,
         span: float = 3.0) -> DataFrame:
    """Exponentially weighted mean with ``a = 2 / (span + 1)``, without bias adjustment.

    The mean is null before the first non-null value and equals it there. A null value
    repeats the previous mean. After ``g`` nulls the next value ``x`` gives
    ``(v * y_prev + a * x) / (v + a)`` with ``v = (1 - a) ** (g + 1)``.
    """
    return ewma_chain(df, keys, order, [(value, out)], span)


def ewma_chain(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str,
               steps: Sequence[tuple[str, str]], span: float = 3.0,
               previous: Mapping[str, str] | None = None) -> DataFrame:
    """Chained exponentially weighted means computed per series with pandas.

    ``steps`` are ``(input, output)`` column pairs applied in order, so ``[("rsv", "k"),
    ("k", "d")]`` smooths ``rsv`` into ``k`` and then ``k`` into ``d``. Same definition as
    ``ewma`` (no bias adjustment; a null repeats the last mean; after gaps the weights of
    absolute positions apply). ``previous`` maps columns to names for their value on the
    series' row before, taken in the same pass. Each series goes to one task, over its whole history, so
    this suits series that a calendar bounds.
    """
    order = [order] if isinstance(order, str) else list(order)
    previous = dict(previous or {})
    outputs = [*[out for _, out in steps], *previous.values()]
    fields = [f for f in df.schema.fields if f.name not in outputs]
    schema = T.StructType([*fields, *[T.StructField(o, T.DoubleType()) for o in outputs]])
    names = [f.name for f in schema.fields]

    def smooth(pdf):
        pdf = pdf.sort_values(order, kind="stable")
        for src, out in steps:
            pdf[out] = pdf[src].astype("float64").ewm(span=span, adjust=False).mean()
        for src, out in previous.items():
            pdf[out] = pdf[src].shift()
        return pdf[names]

    return df.groupBy(*keys).applyInPandas(smooth, schema)


def asof_values(wanted: DataFrame, observed: DataFrame, keys: Sequence[str], time: str, values: Sequence[str]) -> DataFrame:
    """For every distinct key and time of ``wanted``, the latest non-null of each value observed by then.

    Times and observations are merged into one order per key and read in a single pass, so
    no row is compared with a range of others. Observations at the very time count; values
    without one are null. ``observed`` has one row per key and time, and keys aren't null.
    """
    events = wanted.select(*keys, time).distinct().withColumn("_wanted", F.lit(True)).unionByName(
        observed.select(*keys, time, *values).withColumn("_wanted", F.lit(False)), allowMissingColumns=True)
    by_then = series_window(keys, time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.last(v, ignorenulls=True).over(by_then).alias(v) for v in values]
    return events.select(*keys, time, "_wanted", *known).where("_wanted").drop("_wanted")
