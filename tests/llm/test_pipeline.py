"""The corpus pipeline on small rows, odd ones included."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
pytest.importorskip("tokenizers")


def plain(i, n=30):
    return " ".join(f"Street{(i * 31 + k * k) % 997} runs along the quiet harbour." for k in range(n // 6 + i % 4))


@pytest.fixture
def folder(spark, scratch):
    rows = [(i, plain(i), "a", "en", 1) for i in range(200)]
    rows += [(300 + i, plain(i).upper().replace(" ", "!! "), "a", "en", 0) for i in range(200)]
    long = " ".join(f"word{k}" for k in range(150))
    rows += [(600, long + ".", "a", "en", None), (601, long + ".", "a", "en", None), (602, long + " tail.", "a", "en", None),
             (603, None, None, None, None), (604, "", "a", "en", None), (605, plain(9, 60) + " password=made-up-1", "a", "en", None)]
    docs = spark.createDataFrame([(i, t, lang, s, len(t or ""), "x") for i, t, s, lang, _ in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, key string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, *_, q in rows if q is not None], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_every_stage_acts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        left[name] = {r.doc_id for r in docs.collect()}
    assert len(left["quality"] & set(range(200))) > 190 and len(left["quality"] & set(range(300, 500))) < 10
    assert len(left["exact copies"] & {600, 601}) <= 1 and len(left["near copies"] & {600, 601, 602}) <= 1
    assert left["secrets"] == left["near copies"]
    texts = {r.doc_id: r for r in docs.collect()}
    if 605 in texts:
        assert "made-up-1" not in texts[605].text and texts[605].n_chars == len(texts[605].text)


def test_the_whole_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns[:3] == ["doc_id", "start", "length"]
    assert packed.groupBy("doc_id").sum("length").join(packed.select("doc_id", "doc_tokens").distinct(), "doc_id").where("`sum(length)` != doc_tokens").isEmpty()


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).count() == 0
