"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest piece that is not a
phrase yet.  Texts that would compress well together share many phrases, so the Jaccard
likeness of their phrase sets tells how similar they are.  The fingerprint keeps the
smallest hash values of the set, from which that likeness is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash values kept; the standard error of a likeness is at most 0.5 / sqrt(KEPT).
KEPT = 128


def phrase_tree(data: bytes) -> list[int]:
    """Lempel-Ziv phrases as nodes of a tree, numbered from 1 in order of appearance.

    Each node is a known phrase (0 for the empty one) and the byte that follows it, written
    as ``256 * phrase + byte``.  A rest that is a phrase already adds none.
    """
    nodes: dict[int, int] = {}
    get, phrase = nodes.get, 0
    for byte in data:
        key = phrase << 8 | byte
        phrase = get(key, 0)
        if not phrase:
            nodes[key] = len(nodes) + 1
    return list(nodes)


def phrase_hashes(data: bytes) -> np.ndarray:
    """A 32-bit hash of each phrase's bytes: all phrases climb to the root together, adding up byte by byte."""
    nodes = np.array([0, *phrase_tree(data)], "i8")
    parent, value = nodes >> 8, (nodes & 255).astype(np.uint64) + np.uint64(1)
    total, power = np.zeros(len(nodes), np.uint64), np.ones(1, np.uint64)
    climbing = at = np.arange(1, len(nodes))
    while len(at):
        total[climbing] += value[at] * power
        at, power = parent[at], power * np.uint64(0x9E3779B97F4A7C15)
        climbing, at = climbing[at > 0], at[at > 0]
    total = (total ^ total >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (total ^ total >> np.uint64(29))[1:] >> np.uint64(32)


def fingerprint(text: str) -> str:
    """Smallest phrase hashes in ascending order, 8 hexadecimal digits each; empty for an empty text."""
    return np.unique(phrase_hashes(text.encode()))[:KEPT].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard likeness of the phrase sets behind two fingerprints; 1 for two empty texts."""
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4") for s in (a, b))
    least = np.union1d(x, y)[:KEPT]
    return len(np.intersect1d(np.intersect1d(x, y), least)) / len(least) if len(least) else 1.0


def add_fingerprints(rows: DataFrame, texts: Sequence[str], compare: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Replace text columns by ``<name>_fingerprint`` and add ``near_<b>`` for each pair (a, b) to compare.

    Null texts count as empty.  Other columns stay; one that has the name of a new column
    is replaced.
    """
    new = [f"{t}_fingerprint" for t in texts] + [f"near_{b}" for _, b in compare]
    kept = [c for c in rows.columns if c not in texts and c not in new]
    kinds = ["string"] * len(texts) + ["double"] * len(compare)
    schema = rows.select(*(F.col(f"`{c}`") for c in kept), *(F.lit(None).cast(k).alias(n) for n, k in zip(new, kinds, strict=True))).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached = lru_cache(maxsize=8)(fingerprint)  # a text may stand in neighbouring rows
        for batch in batches:
            found = [dict(zip(texts, map(cached, row), strict=True)) for row in zip(*([x or "" for x in batch[t].to_pylist()] for t in texts), strict=True)]
            columns = [pa.array([f[t] for f in found], pa.string()) for t in texts]
            columns += [pa.array([likeness(f[a], f[b]) for f in found], pa.float64()) for a, b in compare]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + columns, kept + new)

    return rows.mapInArrow(add, schema)
