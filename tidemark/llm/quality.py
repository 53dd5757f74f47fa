"""A quality classifier trained by two views that teach each other.

The content view sees only the text: how often each kind of character follows each other
kind, and how often words repeat. The metadata view sees only source, language and length.
Both start from the same labelled documents. In every round each view labels all other
documents it is sure about, and the other view trains on them too. Each view's score is
then calibrated on labelled documents held back from training, and the calibrated evidence
is added up. A view that tells nothing about quality calibrates to the base rate and so
has no say.

The views of all documents are written once. A round is one pass over them in which tasks
add up gradients, so no document leaves its task. At most ``max_labelled`` labels, chosen by
a hash of the id, take part in training; documents with other labels count as unlabelled.

A null text counts as empty and null metadata as its own value. Labels that are null are
left out, and a repeated label row has no effect. With fewer than two classes in the labels
nothing can be learnt, and every document scores the share of good labels (1 without any).
"""

from __future__ import annotations

import warnings
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sums import add_up
from tidemark.llm.word_hash import VISIBLE, byte_blocks, hash_words, text_bytes
from tidemark.session import new_run_dir

#: Kinds of characters: space, line break, small, capital, digit, sentence marks, other marks, beyond ASCII.
_KIND = np.full(256, 6, np.uint8)
for _kind, _bytes in enumerate((b" \t", b"\n\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:?'-")):
    _KIND[list(_bytes)] = _kind
_KIND[128:] = 7
_KINDS = 8
N_CONTENT, N_METADATA = _KINDS * _KINDS + 3, 64 + 3


def content_features(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of neighbouring kinds, and how words repeat."""
    data, ends = text_bytes(texts)
    out = np.zeros((len(texts), N_CONTENT))
    for a, b in byte_blocks(ends):
        part, bounds = data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]
        kind = _KIND[part].astype(np.int64)
        text = np.repeat(np.arange(b - a), np.diff(bounds))
        pair = kind[:-1] * _KINDS + kind[1:]
        same = text[:-1] == text[1:]
        pairs = np.bincount((text[:-1] * _KINDS * _KINDS + pair)[same], minlength=(b - a) * _KINDS * _KINDS).reshape(b - a, -1)
        words, _, per_text = hash_words(data, ends[a:b + 1], VISIBLE)
        owner = np.repeat(np.arange(b - a), per_text)
        for k in (1, 2, 3):
            again = (words[k:] == words[:-k]) & (owner[k:] == owner[:-k])
            out[a:b, -k] = np.bincount(owner[k:][again], minlength=b - a) / np.maximum(per_text, 1)
        out[a:b, :-3] = np.sqrt(pairs / np.maximum(np.diff(bounds), 1)[:, None])
    return out


def metadata_features(source: list, lang: list, texts: pa.Array) -> np.ndarray:
    """Hashed source and language, and the text's length."""
    size = np.log1p(np.diff(text_bytes(texts)[1]))
    out = np.zeros((len(source), N_METADATA))
    for column, values in enumerate((source, lang)):
        slots = {v: zlib.crc32(f"{column}:{v}".encode()) % 64 for v in set(values)}
        out[np.arange(len(values)), [slots[v] for v in values]] += 1
    out[:, -3:] = np.stack([size / 10, (size / 10) ** 2, size < 5], axis=1)
    return out


class Logistic:
    """Logistic regression with an L2 penalty, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.w, self.penalty = np.zeros(x.shape[1] + 1), np.append(np.full(x.shape[1], penalty), 1e-3)
        for _ in range(100):
            if self.step(*self.slopes(x, y)) < 1e-8:
                return
        warnings.warn("the logistic regression has not converged after 100 steps", stacklevel=2)

    def _with_one(self, x: np.ndarray) -> np.ndarray:
        return np.append((x - self.mean) / self.scale, np.ones((len(x), 1)), axis=1)

    def slopes(self, x: np.ndarray, y: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the loss on some rows, which may be added up over parts."""
        x = self._with_one(x)
        p = 1 / (1 + np.exp(-np.clip(x @ self.w, -30, 30)))
        return x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x

    def step(self, gradient: np.ndarray, curvature: np.ndarray) -> float:
        """Move by one Newton step, shortened when long; returns its largest part."""
        step = np.linalg.solve(curvature + np.diag(self.penalty), gradient + self.penalty * self.w)
        largest = float(np.abs(step).max())
        self.w -= step / max(1.0, largest)
        return largest

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._with_one(x) @ self.w, -30, 30)


#: What a view learns from another's labels of one class: their number, the gradient and the curvature.
Lesson = tuple[float, np.ndarray, np.ndarray]


def lessons(models: list[Logistic], views: list[np.ndarray], sure: float) -> list[list[Lesson]]:
    """For each view, what it learns from the documents the other view surely calls bad, and good."""
    limit = np.log(sure / (1 - sure))
    out = []
    for i, model in enumerate(models):
        logit = models[1 - i].logit(views[1 - i])
        chosen = (views[i][logit < -limit], views[i][logit > limit])
        out.append([(float(len(x)), *model.slopes(x, label)) for label, x in enumerate(chosen)])
    return out


def co_train(views: list[np.ndarray], y: np.ndarray, teach: Callable[[list[Logistic]], list[list[Lesson]]],
             rounds: int = 6) -> CoTrained:
    """Fit both views, let each learn from the other's sure labels, and calibrate them.

    ``y`` is 1 for good documents; ``teach`` gives the :func:`lessons` from all unlabelled
    documents. These weigh as much as the labelled ones at most, and the classes keep their
    proportion, so a view that is sure of one class only teaches nothing.
    """
    held = np.arange(len(y)) % 4 == 0
    prior = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.99
    if len(np.unique(y[held])) < 2 or len(np.unique(y[~held])) < 2:
        return CoTrained([], [], np.log(prior / (1 - prior)))
    known = y[~held].astype(float)
    models = [Logistic(v[~held], known) for v in views]
    for _ in range(rounds):
        moved = []
        for model, view, taught in zip(models, views, teach(models), strict=True):
            gradient, curvature = model.slopes(view[~held], known)
            shares = (1 - known.mean(), known.mean())
            total = min(len(known), *(n / share for (n, _, _), share in zip(taught, shares, strict=True)))
            for (n, slope, bend), share in zip(taught, shares, strict=True):
                weight = total * share / max(n, 1)
                gradient, curvature = gradient + weight * slope, curvature + weight * bend
            moved.append(model.step(gradient, curvature))
        if max(moved) < 1e-3:
            break
    calibrations = [Logistic(m.logit(v[held])[:, None], y[held].astype(float)) for m, v in zip(models, views, strict=True)]
    return CoTrained(models, calibrations, float(np.log(y[held].mean() / (1 - y[held].mean()))))


class CoTrained:
    """Two calibrated views and the log odds of a good document without any evidence."""

    def __init__(self, models: list[Logistic], calibrations: list[Logistic], prior: float):
        self.models, self.calibrations, self.prior = models, calibrations, prior

    def score(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of a good document by content, by metadata, and by both."""
        logits = [c.logit(m.logit(v)[:, None]) for m, c, v in zip(self.models, self.calibrations, views, strict=False)]
        logits = logits or [np.full(len(v), self.prior) for v in views]
        return tuple(1 / (1 + np.exp(-x)) for x in (*logits, logits[0] + logits[1] - self.prior))


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [content_features(batch.column("text")),
            metadata_features(batch.column("source").to_pylist(), batch.column("lang").to_pylist(), batch.column("text"))]


def _inputs(docs: DataFrame, *more) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source", "lang", *more)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, sure: float = 0.95) -> CoTrained:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and on all documents without a label.

    A view labels the documents whose class it gives a probability of ``sure`` or more.
    """
    spark, schema = docs.sparkSession, "doc_id long, quality int, x binary"
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.concatenate(_views(batch), axis=1).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()),
                                              pa.array([row.tobytes() for row in x], pa.binary())], ["doc_id", "quality", "x"])

    path = new_run_dir(spark, "quality-views")
    joined = _inputs(docs).join(F.broadcast(labelled), "doc_id", "left")  # bounded by max_labelled
    joined.mapInArrow(features, schema).write.option("compression", "zstd").parquet(path)
    seen = spark.read.schema(schema).parquet(path)

    def split(rows: list[bytes]) -> list[np.ndarray]:
        x = np.frombuffer(b"".join(rows), np.float32).reshape(-1, N_CONTENT + N_METADATA).astype(np.float64)
        return [x[:, :N_CONTENT], x[:, N_CONTENT:]]

    shapes = [(), (N_CONTENT + 1,), (N_CONTENT + 1,) * 2] * 2 + [(), (N_METADATA + 1,), (N_METADATA + 1,) * 2] * 2
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])

    def teach(models: list[Logistic]) -> list[list[Lesson]]:
        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(ends[-1])
            for batch in batches:
                found = lessons(models, split(batch.column("x").to_pylist()), sure)
                total += np.concatenate([np.ravel(part) for view in found for lesson in view for part in lesson])
            return total

        total = add_up(seen.where("quality is null").select("x"), run, ends[-1])
        parts = [part.reshape(shape) for part, shape in zip(np.split(total, ends[:-1]), shapes, strict=True)]
        return [[tuple(parts[i:i + 3]), tuple(parts[i + 3:i + 6])] for i in (0, 6)]

    rows = seen.where("quality is not null").groupBy("doc_id").agg(F.min(F.struct("quality", "x")).alias("r")).select("doc_id", "r.*").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))
    return co_train(split([r.x for r in rows]), np.array([r.quality > 0 for r in rows], int), teach)


def score_quality(docs: DataFrame, model: CoTrained, threshold: float = 0.5) -> DataFrame:
    """Per document both views' scores, the combined one, and whether it reaches ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata, quality = model.score(_views(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(content), pa.array(metadata),
                                              pa.array(quality), pa.array(quality >= threshold)],
                                             ["doc_id", "content_score", "metadata_score", "quality_score", "kept"])

    return _inputs(docs).mapInArrow(run, "doc_id long, content_score double, metadata_score double, quality_score double, kept boolean")


def keep_good_documents(docs: DataFrame, model: CoTrained, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; all columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            views = [content_features(texts), metadata_features(batch.column("source").to_pylist(), batch.column("lang").to_pylist(), texts)]
            yield batch.filter(pa.array(model.score(views)[2] >= threshold))

    return docs.mapInArrow(run, docs.schema)
