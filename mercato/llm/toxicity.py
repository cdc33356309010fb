"""Toxicity by a chain of linear classifiers.

The categories are kinds of toxic texts, found by clustering the words that mark them, and
``toxic`` itself.  They are predicted one after the other, and each model sees the
probabilities of the categories before it.  While training, those probabilities come from models that were
fitted without the document's fold, so later models learn how reliable earlier ones are on
new documents.  Features are the words of a text and their first letters, as insults are
inflected and compounded; which of them matter is found by counting over labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Scratch

#: Labelled documents used for training, at most; taken by a hash of their ids.
TRAINING_ROWS = 20_000
FEATURES = 3000
FOLDS = 3
STEMS = (4, 5, 6, 7)
THRESHOLD = 0.5
#: Kinds of toxic texts; every toxic text belongs to one.
KINDS = ("kind_1", "kind_2")
_WORD = re.compile(r"[^\W\d_]+")



def features(text: str | None) -> set[str]:
    """Distinct words of a text, and their first letters followed by ``*``."""
    found = set(_WORD.findall((text or "").lower()))
    return found.union(*({f"{w[:k]}*" for w in found if len(w) >= k} for k in STEMS))


@dataclass(frozen=True)
class Chain:
    """Fitted chain: per category the weights of the features, of earlier categories' log odds, and a constant."""

    categories: tuple[str, ...]
    places: dict[str, int]
    weights: np.ndarray
    links: np.ndarray
    constants: np.ndarray

    def score(self, text: str | None) -> list[float]:
        """Probability of each category."""
        at = sorted(self.places[f] for f in self.places.keys() & features(text))
        sums = self.weights[:, at].sum(axis=1) + self.constants
        odds: list[float] = []
        for k, total in enumerate(sums):
            odds.append(float(np.clip(total + np.dot(self.links[k, :k], odds), -30, 30)))
        return [1 / (1 + float(np.exp(-x))) for x in odds]


def _fit(rows: np.ndarray, cols: np.ndarray, n_features: int, earlier: np.ndarray, y: np.ndarray, keep: np.ndarray, steps: int = 200, ridge: float = 0.05):
    """Logistic regression on sparse 0/1 features and dense log odds, over the kept documents.

    Gradient steps with momentum; each weight's step is scaled by how often its feature occurs.
    """
    used = keep[rows]
    rows, cols = rows[used], cols[used]
    w, v, b = np.zeros(n_features), np.zeros(earlier.shape[1]), 0.0
    mw, mv, mb = np.zeros_like(w), np.zeros_like(v), 0.0
    sw = 1 / (ridge + 0.25 * np.bincount(cols, minlength=n_features))
    sv, n = 1 / (ridge + 0.25 * (earlier[keep] ** 2).sum(axis=0)), max(1, keep.sum())
    per_row = max(1.0, np.percentile(np.bincount(rows, minlength=len(y)), 99)) if len(rows) else 1.0
    rate = 1 / (1 + np.sqrt(per_row))
    for _ in range(steps):
        z = np.bincount(rows, w[cols], minlength=len(y)) + earlier @ v + b
        off = np.where(keep, y - 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)
        mw = 0.9 * mw + rate * sw * (np.bincount(cols, off[rows], minlength=n_features) - ridge * w)
        mv = 0.9 * mv + rate * sv * (off @ earlier - ridge * v)
        mb = 0.9 * mb + 2 / n * off.sum()
        w, v, b = w + 0.3 * mw, v + 0.3 * mv, b + 0.3 * mb
    return w, v, b


def _kinds(rows: np.ndarray, cols: np.ndarray, marks: np.ndarray, toxic: np.ndarray, kinds: int, steps: int = 20) -> np.ndarray:
    """Number of each toxic text's kind, by k-means on the directions of its features weighted by ``marks``.

    Each kind starts from the feature that marks most of the toxic texts without an earlier kind's.
    """
    used = toxic[rows]
    rows, cols = rows[used], cols[used]
    value = marks[cols] / np.sqrt(np.bincount(rows, marks[cols] ** 2, minlength=len(toxic)))[rows]
    centres, free = np.zeros((kinds, len(marks))), toxic.copy()
    for centre in centres:
        weight = np.bincount(cols, marks[cols] * free[rows], minlength=len(marks))
        if weight.any():
            centre[weight.argmax()] = 1
            free[rows[cols == weight.argmax()]] = False
    for _ in range(steps):
        kind = np.stack([np.bincount(rows, value * centre[cols], minlength=len(toxic)) for centre in centres]).argmax(axis=0)
        centres = np.stack([np.bincount(cols, value * (kind[rows] == k), minlength=len(marks)) for k in range(kinds)])
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return kind


def fit_chain(labelled: DataFrame, kinds: Sequence[str] = KINDS, most_rows: int = TRAINING_ROWS, n_features: int = FEATURES) -> Chain:
    """Fit a chain for ``kinds`` and ``toxic`` on ``labelled`` (doc_id, text and toxic as 0/1; null counts as 0).

    About ``most_rows`` documents are used, taken by a hash of their ids.  Without positive
    labels every probability is near 0.
    """
    categories = (*kinds, "toxic")
    share = min(1.0, most_rows / max(1, labelled.count()))
    taken = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    scratch = Scratch(labelled.sparkSession, "toxicity")
    sample = scratch.write(taken.select("doc_id", "text", F.coalesce(F.col("toxic").cast("int"), F.lit(0)).alias("y")).repartition(4 * labelled.sparkSession.sparkContext.defaultParallelism), "sample")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = pa.array([sorted(features(t)) for t in part["text"].to_pylist()], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["y"], found], ["doc_id", "y", "found"])

    found = sample.mapInArrow(extract, "doc_id long, y int, found array<string>")
    counts = found.select(F.explode("found").alias("feature"), "y").groupBy("feature").agg(F.sum("y").alias("pos"), F.count("*").alias("n"))
    sizes = sample.agg(F.sum("y"), F.count("*")).first()
    positives, total = float(sizes[0] or 0), float(sizes[1])
    lift = F.log(((F.col("pos") + 0.5) / (positives + 1)) / ((F.col("n") - F.col("pos") + 0.5) / (total - positives + 1)))
    chosen = counts.where("pos >= 3").select("feature", lift.alias("lift"), (F.col("pos") * lift).alias("gain")).where("gain > 0").orderBy(F.desc("gain"), "feature").limit(n_features)
    best = chosen.collect()  # at most n_features
    places, marks = {r.feature: k for k, r in enumerate(best)}, np.array([r.lift for r in best], float)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [[places[f] for f in features(t) if f in places] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["y"], pa.array(at, pa.list_(pa.int32()))], ["doc_id", "y", "at"])

    table = sample.mapInArrow(locate, "doc_id long, y int, at array<int>").toArrow()  # at most most_rows
    at = table["at"].to_pylist()
    scratch.drop()
    rows = np.repeat(np.arange(len(at)), [len(a) for a in at])
    cols = np.array([c for a in at for c in a], "i8")
    toxic = np.array(table["y"].to_pylist(), bool)
    kind = _kinds(rows, cols, marks, toxic, len(kinds))
    y = np.column_stack([*(toxic & (kind == c) for c in range(len(kinds))), toxic]).astype(float)
    fold = np.array([hash((i or 0) * 2654435761 % (1 << 32)) % FOLDS for i in table["doc_id"].to_pylist()], int)

    k = len(categories)
    weights, links, constants = np.zeros((k, len(places))), np.zeros((k, k)), np.full(k, -10.0)
    odds = np.zeros((len(at), k))
    for c in range(k):
        if not y[:, c].any():
            odds[:, c] = -10.0
            continue
        for f in range(FOLDS):
            w, v, b = _fit(rows, cols, len(places), odds[:, :c], y[:, c], fold != f)
            out = np.bincount(rows, w[cols], minlength=len(at)) + odds[:, :c] @ v + b
            odds[fold == f, c] = np.clip(out, -30, 30)[fold == f]
        weights[c], links[c, :c], constants[c] = _fit(rows, cols, len(places), odds[:, :c], y[:, c], np.ones(len(at), bool))
    return Chain(categories, places, weights, links, constants)


def score_texts(docs: DataFrame, chain: Chain, prefix: str = "p_") -> DataFrame:
    """Add the probability of each category to ``docs``, as columns of the prefix and the category.

    Null and empty texts get the constant part of the models.  Other columns stay; one that
    has the name of a new column is replaced.
    """
    new = [prefix + c for c in chain.categories]
    kept = [c for c in docs.columns if c not in new]
    schema = docs.select(*(F.col(f"`{c}`") for c in kept), *(F.lit(0.0).alias(c) for c in new)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.array([chain.score(t) for t in batch["text"].to_pylist()]).reshape(len(batch), len(new))
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(p[:, k]) for k in range(len(new))], kept + new)

    return docs.mapInArrow(score, schema)


def label_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``TRAINING_ROWS`` labelled documents with ``toxic``; of several labels for one document the highest counts."""
    picked = (
        labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic")


def classify(docs: DataFrame, labels: DataFrame, prefix: str = "p_") -> DataFrame:
    """``docs`` with a probability per kind and for ``toxic``, from a chain fitted on their labels."""
    return score_texts(docs, fit_chain(label_documents(docs, labels)), prefix)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the chain calls toxic.  All columns are kept."""
    prefix = "p_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = "_" + prefix
    scored = classify(docs, labels, prefix)
    return scored.where(F.col(f"{prefix}toxic") < THRESHOLD).select(*(F.col(f"`{c}`") for c in docs.columns))
