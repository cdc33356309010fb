"""Find benchmark passages in documents, also edited ones, by the q-gram lemma.

A passage of m characters that occurs with at most k edits shares at least
``m + 1 - q * (k + 1)`` character q-grams with the text, and their offsets (position in the
text minus position in the passage) differ by k at most.  So shared q-grams are counted in
overlapping bands of offsets, bands below that bound are dropped without a look at the
text, and the few that remain are checked by an alignment within the band.

The benchmark is the query set: it is worked off in blocks of bounded size, each against
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import words
from .workers import give_back_memory

Q = 8
EDIT_SHARE = 0.1
#: Longer items are cut into overlapping passages of this length.  They begin so close together
#: that a copied part of this length is found wherever it begins.
PASSAGE, STEP = 160, 20
BLOCK_CHARS = 4_000_000
TABLE_BITS = 22
GAP = np.uint32(0xFFFFFFFF)  # between texts; equals no character
FOUND = "doc_id long, item_id long, edits int, passage_chars int"


def normalise(text: str | None) -> np.ndarray:
    """Code points of a text with A-Z in lower case and single spaces between words."""
    return np.frombuffer(b" ".join(words((text or "").encode())).decode().encode("utf-32-le"), np.uint32)


def _grams(chars: np.ndarray) -> np.ndarray:
    h = np.zeros(max(0, len(chars) - Q + 1), np.uint64)
    for k in range(Q):
        h = h * np.uint64(0x9E3779B97F4A7C15) + chars[k : len(chars) - Q + 1 + k]
    return h ^ h >> np.uint64(32)


class Passages:
    """Passages of some benchmark items, with an index of their q-grams."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.items, self.chars = [], []
        for item_id, text in items:
            chars = normalise(text)
            if len(chars) >= Q:  # shorter ones can't be told from chance
                for at in [*range(0, max(1, len(chars) - PASSAGE), STEP), max(0, len(chars) - PASSAGE)]:
                    self.items.append(item_id)
                    self.chars.append(chars[at : at + PASSAGE])
        sizes = np.array([len(c) for c in self.chars], "i8")
        self.edits = np.minimum((sizes * EDIT_SHARE).astype("i8"), sizes // Q - 1)
        self.bound = sizes + 1 - Q * (self.edits + 1)
        grams = [_grams(c) for c in self.chars]
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, "i8")])[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.hashes & np.uint64((1 << TABLE_BITS) - 1)] = True
        self.step = int(self.edits.max(initial=0)) + 1

    def search(self, chars: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage, offset in ``chars``, edits) of the regions that hold a passage within its edit budget."""
        grams = _grams(chars)
        at = np.flatnonzero(self.table[grams & np.uint64((1 << TABLE_BITS) - 1)])
        low = np.searchsorted(self.hashes, grams[at], "left")
        n = np.searchsorted(self.hashes, grams[at], "right") - low
        entry = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        offset = np.repeat(at, n) - self.place[entry] + PASSAGE  # not negative
        # Bands are two steps wide and start at every step, so any k neighbouring offsets share one.
        bands = len(chars) // self.step + PASSAGE + 2
        key = self.passage[entry] * bands + offset // self.step + 1
        keys, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        passage, band = keys // bands, keys % bands
        keep = counts >= self.bound[passage]
        passage, start = passage[keep], (band[keep] - 1) * self.step - PASSAGE
        edits = self._align(chars, passage, start)
        return [(int(p), int(s), int(e)) for p, s, e in zip(passage, start, edits, strict=True) if e <= self.edits[p]]

    def _align(self, chars: np.ndarray, passage: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Fewest edits between each passage and the text along offsets of its band, all regions at once."""
        width = 2 * self.step
        cost = np.zeros((len(passage), width), "i4")
        best = np.full(len(passage), PASSAGE, "i4")
        ramp = np.arange(width, dtype="i4")
        sizes = np.array([len(self.chars[p]) for p in passage], "i8")
        text = np.full((len(passage), PASSAGE), GAP - 1, np.uint32)
        for row, p in enumerate(passage):
            text[row, : sizes[row]] = self.chars[p]
        for i in range(int(sizes.max(initial=0))):
            spots = start[:, None] + i + ramp
            seen = np.where((spots >= 0) & (spots < len(chars)), chars[np.clip(spots, 0, len(chars) - 1)], GAP)
            new = cost + (seen != text[:, i : i + 1])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)  # a character of the passage is missing
            cost = np.minimum.accumulate(new - ramp, axis=1) + ramp  # characters were put in
            best = np.where(sizes == i + 1, cost.min(axis=1), best)
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per doc_id and item_id.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Returns the fewest edits and the length of that passage.  Case and white space don't
    count.  Null and empty texts match nothing, nor do items shorter than ``Q`` characters.
    Repeated rows are reported once; null ids are kept as they are.
    """
    total = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = int(total // block_chars) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    def search(items: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)  # about block_chars characters

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value)
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.slice(at, 500)
                    texts = [normalise(t) for t in part["text"].to_pylist()]
                    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
                    joined = np.full(starts[-1], GAP)
                    for t, s in zip(texts, starts, strict=False):
                        joined[s : s + len(t)] = t
                    ids, rows = part["doc_id"].to_pylist(), []
                    for p, start, edits in passages.search(joined):
                        middle = start + passages.step + len(passages.chars[p]) // 2
                        rows.append((ids[np.searchsorted(starts, middle, "right") - 1], passages.items[p], edits, len(passages.chars[p])))
                    columns = zip(*rows, strict=True) if rows else [[]] * 4
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "edits", "passage_chars"])
            del passages
            give_back_memory()

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND)

    found = [
        search([tuple(r) for r in benchmark.where(block == b).select(F.col("item_id").cast("long"), "text").collect()]) for b in range(blocks)
    ]
    best = F.min(F.struct("edits", "passage_chars"))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Rows are told apart by id and text, so clean rows stay whatever their ids.  All columns are kept.
    """
    key = F.xxhash64("doc_id", "text")
    leaked = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"))
    return rows.join(leaked, "key", "left_anti").select("row.*")
