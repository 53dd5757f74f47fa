"""Streaming bar jobs: results equal the batch jobs whatever the batch split, and a
restart from the checkpoint neither loses nor repeats rows."""

import glob
import os
import uuid
import datetime as dt
import random

import pytest
from tidemark.operators.aggregates import quarterly_means
from tidemark.operators.cleaning import intraday_return
from tidemark.sources import bars as bar_source
from tidemark.streaming import bars as streaming
from tidemark.tables import SCHEMAS


def _rows(n=400, seed=5):
    """Invented landed rows with repeats, late restatements and a few invalid rows."""
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2021, 1, 1)
    for i in range(n):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(120))
        pair = rng.choice(["GBPUSD=X", "usdjpy", "EUR_USD"])
        close = rng.uniform(0.5, 2.0) if rng.random() > 0.03 else 0.0
        loaded = base + dt.timedelta(hours=rng.randrange(4000))
        rows.append((f"v{i % 3}/f.csv", f"v{i % 3}", pair, day.strftime("%Y/%-m/%-d"), 1.0, 2.5, 0.4, close, loaded))
    rows += rows[:20]
    return rows


def _land(spark, rows, folder, files):
    df = spark.createDataFrame(rows, SCHEMAS["fx_bars"])
    df.repartitionByRange(files, "loaded_at").write.mode("overwrite").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMAS["fx_bars"]).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_upsert_and_quarterly_rates_equal_batch_results(spark, scratch):
    rows = _rows()
    _land(spark, rows, f"{scratch}/landing", 5)
    _run(streaming.start_bars_upsert(_stream(spark, f"{scratch}/landing"), f"{scratch}/store", f"{scratch}/ck1"))
    raw = spark.createDataFrame(rows, SCHEMAS["fx_bars"])
    norm = bar_source.normalize_bars(raw)
    want = bar_source.latest_versions(norm.where("date IS NOT NULL").where("pair RLIKE '^[A-Z]{6}$'")) \
        .select("venue", "pair", "date", *bar_source.PRICES, "loaded_at")
    got = streaming.read_bar_store(spark, f"{scratch}/store")
    assert sorted(got.collect()) == sorted(want.collect())

    _run(streaming.start_quarterly_rates(_stream(spark, f"{scratch}/landing"), f"{scratch}/vstore",
                                         f"{scratch}/rates", f"{scratch}/ck2"))
    batch = quarterly_means(intraday_return(bar_source.daily_bars(raw), "change"), ["pair"], "date",
                            {"avg_open": "open_price", "avg_close": "close_price", "avg_change": "change"}, 6)
    got_rates = streaming.read_rates(spark, f"{scratch}/rates")
    assert sorted(got_rates.collect()) == sorted(batch.select(*got_rates.columns).collect())


def test_quarantine_restart_does_not_repeat_rows(spark, scratch):
    rows = _rows(seed=9)
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    _land(spark, first, f"{scratch}/landing/part=1", 2)
    stream = spark.readStream.schema(SCHEMAS["fx_bars"]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
    _run(streaming.start_quarantine(stream, f"{scratch}/q", f"{scratch}/ck"))
    _land(spark, second, f"{scratch}/landing/part=2", 2)
    stream = spark.readStream.schema(SCHEMAS["fx_bars"]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
    _run(streaming.start_quarantine(stream, f"{scratch}/q", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/q")
    want = bar_source.quarantine(spark.createDataFrame(rows, SCHEMAS["fx_bars"]))
    assert got.count() == want.count()
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = _rows(seed=13)
    batch = spark.createDataFrame(rows, SCHEMAS["fx_bars"])
    store = f"{scratch}/store"
    streaming.init_table(spark, store, streaming.STORE_SCHEMA, streaming.STORE_PARTITIONS)
    winners = streaming.batch_winners(batch, validate=False)
    streaming.merge_into_store(winners, store, f"{scratch}/redo/0")
    once = sorted(streaming.read_bar_store(spark, store).collect())
    streaming.merge_into_store(streaming.batch_winners(batch, validate=False), store, f"{scratch}/redo/1")
    assert sorted(streaming.read_bar_store(spark, store).collect()) == once


def test_stop_while_partitions_are_replaced(spark, scratch, monkeypatch):
    rows = sorted(_rows(seed=19), key=lambda r: r[-1])
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    store, replace = f"{scratch}/store", streaming._overwrite_partitions
    streaming.init_table(spark, store, streaming.STORE_SCHEMA, streaming.STORE_PARTITIONS)

    def merge(part, batch):
        new = streaming.batch_winners(spark.createDataFrame(part, SCHEMAS["fx_bars"]), validate=False)
        return streaming.merge_into_store(new, store, f"{scratch}/redo/{batch}")

    def stopped(df, path, partitions):
        """The old partitions are gone and the new ones not yet there."""
        replace(spark.createDataFrame([], streaming.STORE_SCHEMA), path, partitions)
        for folder in glob.glob(f"{path}/month=*"):
            os.rename(folder, f"{scratch}/gone-{uuid.uuid4().hex}")
        raise KeyboardInterrupt

    merge(first, 0)
    monkeypatch.setattr(streaming, "_overwrite_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        merge(second + first[:1], 1)
    monkeypatch.setattr(streaming, "_overwrite_partitions", replace)
    merged = merge(second + first[:1], 1)
    touched = merged.select("pair", "month").distinct()
    want = streaming.batch_winners(spark.createDataFrame(rows, SCHEMAS["fx_bars"]), validate=False)
    want = want.join(touched, ["pair", "month"], "left_semi").select("venue", "pair", "date")
    assert sorted(streaming.read_bar_store(spark, store).select("venue", "pair", "date").collect()) == sorted(want.collect())


def test_quarterly_rates_restart_reaches_the_batch_result(spark, scratch):
    rows = _rows(seed=17)
    rows.sort(key=lambda r: r[-1])
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    _land(spark, first, f"{scratch}/landing/part=1", 2)

    def stream():
        return spark.readStream.schema(SCHEMAS["fx_bars"]).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")

    args = (f"{scratch}/store", f"{scratch}/rates", f"{scratch}/ck")
    _run(streaming.start_quarterly_rates(stream(), *args))
    _land(spark, second, f"{scratch}/landing/part=2", 2)
    _run(streaming.start_quarterly_rates(stream(), *args))
    raw = spark.createDataFrame(rows, SCHEMAS["fx_bars"])
    batch = quarterly_means(intraday_return(bar_source.daily_bars(raw), "change"), ["pair"], "date",
                            {"avg_open": "open_price", "avg_close": "close_price", "avg_change": "change"}, 6)
    got = streaming.read_rates(spark, f"{scratch}/rates")
    assert sorted(got.collect()) == sorted(batch.select(*got.columns).collect())


def test_copies_of_earlier_batches_are_removed(spark, scratch):
    rows = _rows(seed=23)
    _land(spark, rows, f"{scratch}/landing", 6)
    stream = spark.readStream.schema(SCHEMAS["fx_bars"]).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
    _run(streaming.start_bars_upsert(stream, f"{scratch}/store", f"{scratch}/ck"))
    assert len(os.listdir(f"{scratch}/ck/commits")) > 2 and len(os.listdir(f"{scratch}/ck/redo")) == 1


def _folders(path):
    return {os.path.relpath(f, path) for f, _, _ in os.walk(path) if "=" in os.path.basename(f)}


def test_folders_of_the_bar_store_follow_months_only(spark, scratch):
    batch = spark.createDataFrame(_rows(seed=29), SCHEMAS["fx_bars"])
    streaming.init_table(spark, f"{scratch}/store", streaming.STORE_SCHEMA, streaming.STORE_PARTITIONS)
    merged = streaming.merge_into_store(streaming.batch_winners(batch, validate=False), f"{scratch}/store", f"{scratch}/redo")
    assert _folders(f"{scratch}/store") == {f"month={r.month}" for r in merged.select("month").distinct().collect()}


def test_latest_quotes_fill_one_folder_and_equal_the_batch_result(spark, scratch):
    rows = _rows(seed=31)
    _land(spark, rows, f"{scratch}/landing", 4)
    _run(streaming.start_latest_quotes(_stream(spark, f"{scratch}/landing"), f"{scratch}/store", f"{scratch}/quotes", f"{scratch}/ck"))
    bars = bar_source.daily_bars(spark.createDataFrame(rows, SCHEMAS["fx_bars"])).collect()
    want = []
    for pair in sorted({b.pair for b in bars}):
        last = max(b.date for b in bars if b.pair == pair)
        closes = [b.close_price for b in bars if (b.pair, b.date) == (pair, last)]
        want.append((pair, last, pytest.approx(sum(closes) / len(closes)), len(closes)))
    assert [tuple(r) for r in streaming.read_quotes(spark, f"{scratch}/quotes").orderBy("pair").collect()] == want
    assert not _folders(f"{scratch}/quotes")


def test_folders_of_the_rates_follow_quarters_only(spark, scratch):
    _land(spark, _rows(seed=37), f"{scratch}/landing", 2)
    _run(streaming.start_quarterly_rates(_stream(spark, f"{scratch}/landing"), f"{scratch}/store", f"{scratch}/rates", f"{scratch}/ck"))
    assert _folders(f"{scratch}/rates") == {"year=2021", "year=2021/quarter=1", "year=2021/quarter=2"}
