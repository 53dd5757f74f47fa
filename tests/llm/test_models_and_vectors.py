"""Vectors, components, the wavelet matrix, the attention model's gradient, and quality."""

import math
import tracemalloc

import numpy as np
import pytest
from tidemark.llm import text_scoring
from tidemark.llm.attention import Attention
from tidemark.llm.byte_bpe import ByteBPE
from tidemark.llm.components import connected_components
from tidemark.llm.corpus import tokenizer_file
from tidemark.llm.quality import fit_quality, keep_good_documents, score_quality
from tidemark.llm.vector_dedup import _split, find_near_duplicate_vectors
from tidemark.llm.wavelet import WaveletMatrix


def test_wavelet_matrix():
    ids = np.random.default_rng(0).integers(0, 50, 5000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 16).to_bytes())
    assert (matrix.to_array() == ids).all()
    assert [matrix.access(i) for i in (0, 17, 2048, 4999)] == ids[[0, 17, 2048, 4999]].tolist()
    for symbol in (0, 7, 49, 50):
        places = np.flatnonzero(ids == symbol)
        assert matrix.rank(symbol) == len(places) and matrix.rank(symbol, 3000) == (places < 3000).sum()
        assert [matrix.select(symbol, k) for k in range(0, len(places), 20)] == places[::20].tolist()
    assert WaveletMatrix.build(ids[:0], 16).to_array().tolist() == []


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (52, 50), (60, 60), (None, 3), (50, 51)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 52: 50}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    rows = [(i, (centres[i % 60] + rng.standard_normal(16) * (0.1 if i % 3 else 1)).tolist(), i % 2) for i in range(600)]
    rows += [(600, rows[5][1], 1), (601, rows[5][1], 0), (602, rows[5][1], None), (603, None, 1), (604, [0.0] * 16, 1),
             (605, [math.nan] * 16, 1), (606, [None] * 16, 1), (607, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in find_near_duplicate_vectors(vectors, leaf_size=60).collect()}
    assert len(found) == len(rows)
    total = seen = 0
    for label in (0, 1):
        mine = [r for r in rows[:602] if r[2] == label]
        x = np.array([r[1] for r in mine])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= 0.93
        total += near.sum() - len(mine)
        seen += sum(found[r[0]].n_links for r in mine)
        for i, r in enumerate(mine):
            assert found[r[0]].n_links <= near[i].sum() - 1
    assert total and seen >= 0.9 * total
    for i in range(602, 608):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_attention_gradient():
    rng = np.random.default_rng(0)
    model = Attention(np.ones(1024), width=8, span=4)
    model.flat[:] = rng.normal(0, 0.3, len(model.flat))
    model.fix()
    lengths = np.array([9, 1, 0, 14])
    x, target, place = model.windows(rng.integers(0, 1024, 24), lengths)
    loss, gradient = model.gradient(x, target)
    assert loss == pytest.approx(-model.score(x, target, 3)[0][place].mean(), rel=1e-4)
    for name, values in model.p.items():
        flat, slope = values.reshape(-1), gradient.p[name].reshape(-1)
        k = int(np.argmax(np.abs(slope)))
        kept, losses = flat[k], []
        for step in (0.03, -0.03):
            flat[k] = kept + step
            losses.append(model.gradient(x, target)[0])
        flat[k] = kept
        assert slope[k] == pytest.approx((losses[0] - losses[1]) / 0.06, rel=0.05, abs=2e-4), name


def test_training_steps_reuse_their_memory():
    rng = np.random.default_rng(3)
    model = Attention(np.ones(1024))
    x, target, _ = model.windows(rng.integers(0, 1024, 2048), np.array([2048]))
    plain, (_, slope) = model.flat.copy(), model.gradient(x, target)
    tracemalloc.start()
    assert model.train([(x, target)], 0.03) == 128
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 9 * model.flat.nbytes
    want = plain - 0.03 / 1.01 * slope.flat / (np.abs(slope.flat) + 1e-8)
    free = np.abs(want) < 2.9  # parameters out of range are cut
    free[:1026 * 50].reshape(-1, 25)[:, -1] = False  # constants
    assert np.allclose(model.flat[free], want[free], atol=1e-4)


def test_merging_looks_up_only_new_pairs(monkeypatch):
    bpe, sizes, search = ByteBPE(tokenizer_file("byte_bpe_50k.json")), [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda keys, wanted, *rest, **more: sizes.append(np.size(wanted)) or search(keys, wanted, *rest, **more))
    data = b" international" * 50
    ids, counts = bpe.merge_bytes(np.frombuffer(data, np.uint8), np.full(50, 14))
    assert bpe.decode_bytes(ids)[0] == data and len(set(counts.tolist())) == 1
    assert sum(sizes) < 2 * len(data)


def test_quality_on_held_out_documents(spark):
    plain = [(i, f"Word{i} runs along the quiet street. " * (2 + i % 5), "a", "en", int(i % 7 > 0)) for i in range(600)]
    rows = [(i, t if good else t.upper().replace(" ", "!! "), s, lang, good) for i, t, s, lang, good in plain]
    docs = spark.createDataFrame([r[:4] for r in rows] + [(900, None, None, None), (901, "", "a", "en")],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 2] + [(3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    found = {r.doc_id: r for r in score_quality(docs, model).collect()}
    fresh = [r for r in rows if r[0] % 2 == 0]
    assert sum(found[r[0]].kept == bool(r[4]) for r in fresh) > 0.98 * len(fresh)
    assert keep_good_documents(docs, model).count() == sum(r.kept for r in found.values())
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where("kept").count() == docs.count()


def test_split_vectors_carry_only_the_levels_below(spark):
    rows = [(0, i, 1, t, [float(i), float(-i), 0.5]) for i in range(20) for t in range(2)]
    nodes = spark.createDataFrame(rows, "label int, vector_id long, node long, tree int, places array<double>")
    split = _split(nodes.withColumn("node", nodes.node.cast("decimal(38,0)")), 5, 0.1).collect()
    assert {(r.tree, r.vector_id) for r in split} == {(t, i) for t in range(2) for i in range(20)}
    assert all(r.places == [float(-r.vector_id), 0.5] for r in split)


def test_attention_learns_from_every_training_window(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(Attention, "train", lambda self, batches, rate: seen.extend(
        tuple(row) for _, target in batches for row in target.tolist()) or 1)
    monkeypatch.setattr(text_scoring, "add_up", lambda rows, make, size: make(iter(rows.toArrow().to_batches())))
    texts = [" ".join(f"w{i * k % 997}" for k in range(1, 200)) for i in range(1, 40)]
    docs = spark.createDataFrame([(i, t, i % 5 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    bpe = ByteBPE(path := tokenizer_file("byte_bpe_50k.json"))
    blocks = text_scoring.to_blocks(docs.coalesce(1), path).cache()
    symbols = text_scoring.choose_symbols(np.ones(bpe.size), bpe, len(texts))
    text_scoring.fit_attention(blocks, symbols, least_steps=0)
    model, want = Attention(symbols.counts), []
    for row in blocks.toArrow().to_pylist():
        for a, b, s in text_scoring._streams(row, symbols):
            target = model.windows(s.symbols, s.doc_lengths)[1]
            free = np.repeat(~np.array(row["held_out"][a:b]), -(-s.doc_lengths // model.span))
            want += [tuple(r) for r in target[free].tolist()]
    assert len(want) > 1000 and sorted(seen) == sorted(want)
