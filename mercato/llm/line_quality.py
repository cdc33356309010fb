"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad.  How it is written speaks for one of them: the characters it uses,
how its words look and how often they repeat, and the same of the lines before and after.
Neighbouring lines tend to be alike, which the transitions of the chain learn.  The
probability that a line is good comes from all lines of its text, by the forward-backward
recursion; a document's quality is their mean, weighted by length.

Labels are needed for documents only: all lines of a good document are good, and at least one
of a bad one is bad.  Training makes that as likely as possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Scratch
from .text import byte_chunks

#: Labelled documents used for training, at most; taken by a hash of their ids.
TRAINING_ROWS = 10_000
#: A labelled document of more lines isn't used for training.
TRAINING_LINES = 20_000
TRAINING_TASKS = 16
ROUNDS = 30
RIDGE = 1.0
THRESHOLD = 0.5
#: Bytes after which a line is continued as a new one.
LONGEST_LINE = 1 << 16
BLOCK_LINES, BLOCK_BYTES = 4096, 1 << 20

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [32, *range(9, 14)])
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_WORDLIKE = _CAPITAL | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128)
#: Bytes outside ASCII share the places of control characters.
_PLACE = np.where(_BYTES < 128, _BYTES, _BYTES % 32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, _MIX))
WIDTH = 128 + 8


def split_lines(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where lines begin, their bytes, and the number of lines per text; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    text = np.concatenate([np.arange(len(begins) - 1), np.searchsorted(begins, breaks, "right") - 1])
    order = np.argsort(text, kind="stable")
    starts, text = np.concatenate([begins[:-1], breaks + 1])[order], text[order]
    sizes = np.diff(np.append(starts, begins[-1]))
    pieces = np.maximum(1, -(-sizes // LONGEST_LINE))
    before = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONGEST_LINE
    starts, sizes = np.repeat(starts, pieces) + before, np.minimum(np.repeat(sizes, pieces) - before, LONGEST_LINE)
    return starts, sizes, np.bincount(np.repeat(text, pieces), minlength=len(begins) - 1)


def _features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Features of lines that lie back to back in ``data``: shares of characters, and how words look."""
    n, line = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    length = np.maximum(sizes, 1)
    shares = np.bincount(line * 128 + _PLACE[data], minlength=n * 128).reshape(n, 128) / length[:, None]

    at = np.flatnonzero(~_SPACE[data])  # words are runs of these within a line
    opens = np.ones(len(at), bool)
    opens[1:] = (np.diff(at) > 1) | (np.diff(line[at]) > 0)
    first = np.flatnonzero(opens)
    owner, signs = line[at[first]], ~_WORDLIKE[data[at]]
    words = np.maximum(np.bincount(owner, minlength=n), 1)
    repeated = symbols = np.zeros(n)
    if len(first):
        place = at - np.repeat(at[first], np.diff(np.append(first, len(at))))
        spelling = np.add.reduceat((data[at] + np.uint64(1)) * _POWERS[place % len(_POWERS)], first)
        _, distinct = np.unique((spelling ^ spelling >> np.uint64(29)) * _MIX + owner.astype(np.uint64), return_index=True)
        repeated = 1 - np.bincount(owner[distinct], minlength=n) / words
        symbols = np.bincount(owner, np.logical_and.reduceat(signs, first), n) / words
    doubled = np.append(False, signs[1:] & (data[at[1:]] == data[at[:-1]]) & ~opens[1:])[: len(at)]
    looks = [
        np.log1p(sizes) / 5, np.log(length / words) / 3, repeated, symbols, np.bincount(owner, _CAPITAL[data[at[first]]], n) / words,
        np.bincount(line[at], doubled, n) / length, np.bincount(line[at], signs, n) / words / 3, np.ones(n),
    ]
    return np.column_stack([np.sqrt(shares), *looks]).astype(np.float32)


def line_features(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Features of consecutive lines, in blocks of bounded size."""
    at = 0
    while at < len(starts):
        to = min(at + BLOCK_LINES, max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES))))
        yield _features(data[starts[at] : starts[to - 1] + sizes[to - 1]], _with_breaks(starts[at:to], sizes[at:to]))
        at = to


def _with_breaks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sizes that cover all bytes from the first line to the end of the last."""
    return np.append(np.diff(starts), sizes[-1])


@dataclass(frozen=True)
class Field:
    """Weights of a line's own features and those of its neighbours (columns), and of steps from bad and good to bad and good."""

    weights: np.ndarray
    steps: np.ndarray

    @staticmethod
    def of(flat: np.ndarray) -> Field:
        return Field(flat[:-4].reshape(WIDTH, 3), flat[-4:].reshape(2, 2))


def _odds(votes: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
    """Log odds of each line from its own vote and those of the lines before and after in its text."""
    ends = np.cumsum(n_lines)
    before, after = np.append(0, votes[:-1, 1]), np.append(votes[1:, 2], 0)
    before[ends - n_lines] = after[ends - 1] = 0
    return np.clip(votes[:, 0] + before + after, -30, 30)


def good_lines(odds: np.ndarray, n_lines: np.ndarray, steps: np.ndarray, labels: np.ndarray | None = None) -> tuple:
    """Probability that each line is good, given all lines of its text.

    With ``labels`` of the texts, also returns their log likelihood and its slopes by ``odds``
    and ``steps``.  Texts run side by side, the longest first, so those still going are a prefix.
    """
    order = np.argsort(-n_lines, kind="stable")
    first, n = (np.cumsum(n_lines) - n_lines)[order], n_lines[order]
    going = np.searchsorted(-n, -np.arange(n[0]), "left")
    move, good = np.exp(steps), 1 / (1 + np.exp(-odds))
    own = np.stack([1 - good, good])
    ahead, behind, scale = np.empty_like(own), np.ones_like(own), np.empty(len(odds))
    for t, k in enumerate(going):
        at = first[:k] + t
        now = own[:, at] * (move.T @ ahead[:, at - 1] if t else 1)
        scale[at] = now.sum(axis=0)
        ahead[:, at] = now / scale[at]
    pairs = np.zeros((len(n), 2, 2))
    for t in range(len(going) - 1, 0, -1):
        at = first[: going[t]] + t
        next_ = own[:, at] * behind[:, at] / scale[at]
        if labels is not None:
            pairs[: len(at)] += ahead[:, at - 1].T[:, :, None] * move * next_.T[:, None, :]
        behind[:, at - 1] = move @ next_
    both = ahead * behind
    chance = both[1] / both.sum(axis=0)
    if labels is None:
        return (chance,)
    text = np.repeat(np.arange(len(n_lines)), n_lines)
    all_good = np.bincount(text, np.log(good) - np.log(scale)) + (n_lines - 1) * steps[1, 1]
    all_good = np.minimum(all_good, -1e-9)
    some_bad = np.log(-np.expm1(all_good))
    pull = np.where(labels == 1, 1.0, -np.exp(all_good - some_bad))
    by_steps = -(pull[order][:, None, None] * pairs).sum(axis=0)
    by_steps[1, 1] += (pull * (n_lines - 1)).sum()
    return chance, np.where(labels == 1, all_good, some_bad).sum(), pull[text] * (1 - chance), by_steps


def minimise(slope: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, rounds: int, memory: int = 8) -> np.ndarray:
    """Limited-memory BFGS with step halving; ``slope`` gives a value and its gradient."""
    value, g = slope(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        way, shares = g.copy(), []
        for s, y in reversed(past):
            shares.append(s @ way / (y @ s))
            way -= shares[-1] * y
        way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.abs(g).sum())
        for (s, y), share in zip(past, reversed(shares), strict=True):
            way += s * (share - y @ way / (y @ s))
        step = 1.0
        while True:
            new_value, new_g = slope(x - step * way)
            if new_value <= value - 1e-4 * step * (g @ way):
                break
            step /= 4
            if step < 1e-4:
                return x
        if (new_g - g) @ way < 0:
            past = [*past, (-step * way, new_g - g)][-memory:]
        x, gain, value, g = x - step * way, value - new_value, new_value, new_g
        if gain < 1e-5 * abs(value):
            break
    return x


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Field:
    """Fit the field on the documents that ``labels`` (doc_id, quality as 0/1) names.

    Rows without an id or quality are left out; of several labels for one document the lowest
    counts.  Without labelled documents every line is good with probability 0.5.
    """
    scratch = Scratch(docs.sparkSession, "line-quality")
    picked = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select("doc_id", text).join(F.broadcast(picked), "doc_id").repartition(TRAINING_TASKS, F.xxhash64("doc_id")).sortWithinPartitions("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, begins in byte_chunks(batch["text"]):
                starts, sizes, n_lines = split_lines(data, begins)
                short = n_lines <= TRAINING_LINES
                kept = np.repeat(short, n_lines)
                block = np.concatenate([*line_features(data, starts, sizes)])[kept] if short.any() else np.zeros((0, WIDTH), np.float32)
                columns = [n_lines[short], batch["quality"][part].to_numpy()[short], block]
                yield pa.RecordBatch.from_arrays([pa.array([c.astype(k).tobytes()], pa.binary()) for c, k in zip(columns, ("i8", "i8", "f4"), strict=True)], ["n_lines", "quality", "features"])

    sample = scratch.write(rows.mapInArrow(describe, "n_lines binary, quality binary, features binary"), "sample")

    def slope(flat: np.ndarray) -> tuple[float, np.ndarray]:
        given = Field.of(flat)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    n_lines, quality = (np.frombuffer(row[c], "i8") for c in ("n_lines", "quality"))
                    if not len(n_lines):
                        continue
                    own = np.frombuffer(row["features"], "f4").reshape(-1, WIDTH)
                    _, value, by_odds, by_steps = good_lines(_odds(own @ given.weights, n_lines), n_lines, given.steps, quality)
                    ends = np.cumsum(n_lines)
                    to_before, to_after = np.append(by_odds[1:], 0), np.append(0, by_odds[:-1])  # lines vote for their neighbours, too
                    to_before[ends - 1] = to_after[ends - n_lines] = 0
                    by_weights = own.T @ np.stack([by_odds, to_before, to_after], axis=1)
                    sums = np.concatenate([[len(n_lines), value], by_weights.ravel(), by_steps.ravel()])
                    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        # A vector per chunk of the sample, whose size is bounded; sorted, so that reruns agree.
        found = sorted(bytes(r.sums) for r in sample.mapInArrow(add_up, "sums binary").collect())
        total = sum((np.frombuffer(s) for s in found), np.zeros(len(flat) + 2))
        n = max(1.0, total[0])
        return (RIDGE / 2 * flat @ flat - total[1]) / n, (RIDGE * flat - total[2:]) / n

    model = Field.of(minimise(slope, np.zeros(3 * WIDTH + 4), ROUNDS))
    scratch.drop()
    return model


def score(docs: DataFrame, field: Field) -> DataFrame:
    """Quality of each document: doc_id, score and line_quality, the probability of each line to be good.

    The score is the lines' mean, weighted by their bytes.  Null and empty texts are one empty
    line.  Other columns are ignored; repeated rows come back repeated.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, begins in byte_chunks(batch["text"]):
                starts, sizes, n_lines = split_lines(data, begins)
                votes = np.concatenate([own @ field.weights for own in line_features(data, starts, sizes)])
                (chance,) = good_lines(_odds(votes, n_lines), n_lines, field.steps)
                text = np.repeat(np.arange(len(n_lines)), n_lines)
                quality = np.bincount(text, chance * (sizes + 1)) / np.bincount(text, sizes + 1)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_lines)), pa.int32()), pa.array(chance, pa.float32()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][part], pa.array(np.clip(quality, 0, 1)), lists], ["doc_id", "score", "line_quality"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(judge, "doc_id long, score double, line_quality array<float>")
