"""Phrases, importance resampling, radix ranks and the permutation index against brute force."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tidemark.llm.permutation_index import InvertedFiles, find_nearest
from tidemark.llm.phrase_mining import mine_phrases
from tidemark.llm.quotient_filter import CountingQuotientFilter
from tidemark.llm.radix_sort import radix_ranks
from tidemark.llm.resampling import draw_like_target

LOWER = {i: i + 32 for i in range(65, 91)}


def random_texts(n, seed, words=12):
    rng = np.random.default_rng(seed)
    vocabulary = ["New", "york", "city", "Élan", "a-b", "x1", "the", "of", "straße", "7"][:words]
    joins = np.array([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "])
    return ["".join(w + j for w, j in zip(rng.choice(vocabulary, k), rng.choice(joins, k), strict=True))
            for k in rng.integers(0, 40, n).tolist()]


def phrases_by_hand(rows, max_words, min_count, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("max_words", "top"), [(3, 2000), (4, 7), (2, 30)])
def test_phrases_equal_brute_force(spark, max_words, top):
    rows = [(t, ["en", "fr", None][i % 3]) for i, t in enumerate(random_texts(300, 5))]
    rows += [(None, "en"), ("", "de"), (" \t ", "de"), ("w" * 200_000 + " end", "en"), ("go on " * 3000, "en"), ("go on " * 3000, "en")]
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "text string, lang string, slot long, word string")
    found = sorted(tuple(r) for r in mine_phrases(docs, max_words, top=top, bitmap_bits=16).collect())
    assert found == phrases_by_hand(rows, max_words, 10, top)


def test_phrases_of_an_empty_table(spark):
    found = mine_phrases(spark.createDataFrame([], "text string, lang string"))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and found.count() == 0


@pytest.mark.parametrize("lanes", [2, 3])
def test_quotient_filters_keep_exact_counts(lanes):
    rng = np.random.default_rng(lanes)
    pool = rng.integers(0, 1 << 64, (5000, lanes), np.uint64)
    pool[:50, 0] = 7  # a common first word
    parts = [pool[rng.integers(0, len(pool), 20_000)] for _ in range(3)]
    parts[0][:600] = pool[3]
    want = Counter(tuple(row) for part in parts for row in part.tolist())
    filters = [CountingQuotientFilter.count(p, np.ones(len(p), np.int64)) for p in parts]
    found = Counter()
    by_slice = defaultdict(list)
    for f in filters:
        for i, part in f.slices(3):
            by_slice[i].append(CountingQuotientFilter.from_bytes(part.to_bytes()))
    for group in by_slice.values():
        merged = CountingQuotientFilter.merge(group)
        found.update(dict(zip(map(tuple, merged.ngrams().tolist()), merged.counts.tolist(), strict=True)))
    assert found == want
    empty = CountingQuotientFilter.count(pool[:0], np.zeros(0, np.int64))
    assert len(CountingQuotientFilter.from_bytes(empty.to_bytes()).counts) == 0


def test_radix_ranks_sort_by_all_keys(spark):
    rng = np.random.default_rng(4)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(-5, 5, 3000), rng.integers(-(1 << 40), 1 << 40, 3000), strict=True)]
    rows += [(0, -(1 << 63)), (0, (1 << 63) - 1), (0, 0), (0, 0)]
    ranked = radix_ranks(spark.createDataFrame(rows, "a long, b long"), ["a", "b"]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in sorted(ranked, key=lambda r: r["rank"])] == sorted(rows)
    assert radix_ranks(spark.createDataFrame([], "a long"), ["a"]).count() == 0
    assert [r["rank"] for r in radix_ranks(spark.createDataFrame([(3,)], "a long"), ["a"]).collect()] == [1]


def sample_by_hand(rows, target, percent, least, buckets, seed):
    def features(text):
        return [crc32(w.encode()) % buckets for w in re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([r[1] for r in rows], target))
    n_s, n_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(buckets)]
    out = []
    for doc_id, text in rows:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(found), weight, score, None])
    able = sorted((o for o in out if o[1] >= least and o[0] is not None), key=lambda o: (-o[3], o[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=str)


def test_resampling_equals_brute_force(spark):
    rows = list(enumerate(random_texts(400, 6)))
    rows += [(400, None), (401, ""), (None, "the city of the city of " * 9), (402, "é" * 100_000), (403, "of the " * 20_000), (5, rows[5][1]), (-8, rows[7][1])]
    target = ["New York, new york!", None, "7 x1"]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, rank int, position int")
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=5, buckets=50)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == sample_by_hand(rows, target, 30, 5, 50, 2024)
    assert draw_like_target(docs.limit(0), docs.limit(0)).count() == 0


def test_footrule_distance():
    rng = np.random.default_rng(2)
    orders = np.array([rng.permutation(12)[:5] for _ in range(40)])
    files = InvertedFiles(orders, 12)
    place = [{p: i for i, p in enumerate(o)} for o in orders.tolist()]
    for a in range(0, 40, 7):
        want = [sum(abs(place[a].get(p, 5) - place[b].get(p, 5)) for p in range(12)) for b in range(40)]
        assert (5 * 6 - 2 * files.closeness(orders[a])).tolist() == want


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((6000, 24)) * rng.uniform(0.5, 1.5, (6000, 1))
    x[1000:1400] = x[999]  # many equal vectors: the smallest ids count
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())]
    odd = [(7000, None, 1), (7001, [0.0] * 24, 1), (7002, [math.nan] * 24, 1), (7003, [1.0, None], 1), (7004, [], 1), (None, rows[0][1], 1),
           (5, rows[5][1], 2)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, block int")
    found = defaultdict(list)
    for r in find_nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score, r["rank"]))
    assert sorted(found) == list(range(0, 6000, 50))
    hits = 0
    for q, got in found.items():
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(6000), -score)).tolist() if i != q][:10]
        hits += len({i for i, _, _ in got} & set(best))
        assert [r for _, _, r in got] == list(range(1, 11))
        assert all(s == pytest.approx(score[i], abs=1e-12) for i, s, _ in got)
        assert got == sorted(got, key=lambda g: (-g[1], g[0]))
    assert hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (2, [3.0, 4.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = [(r.vec_id, r.score) for r in find_nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()]
    assert found == [(2, 3.0), (3, 1.0), (1, 0.5)]
    assert find_nearest(few.limit(0), few).count() == 0 and find_nearest(few, few.limit(0)).count() == 0


def test_every_query_meets_every_block(spark):
    x = np.random.default_rng(8).standard_normal((4200, 512))  # enough for three blocks
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = find_nearest(vectors, vectors.where("vec_id % 100 = 0"), k=5, least=10).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 4200, 100):
        score = x @ x[q]
        score[q] = -np.inf
        want += [(q, i) for i in np.argsort(-score)[:5].tolist()]
    assert [(r.query_id, r.vec_id) for r in found] == want
