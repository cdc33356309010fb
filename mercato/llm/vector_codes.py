"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components are rounded to integers, of which a dimension has few distinct ones.  Vectors are
therefore kept as blocks with a dictionary of values per dimension.  To find the nearest
entries of a block, the squared differences of its dictionary values to all entries are
tabulated once; the distances of all vectors are then looked up by their dictionary codes and
added.  The sums behind new entries come from counts per value and entry in the same way.

All arithmetic is on integers, so codebooks and codes don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import hot_key_join, hot_keys
from .staging import Scratch

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components are held within this bound, so that squared distances fit a long.
LARGEST = 1 << 26
BLOCK_ROWS = 4096
BLOCKS = "ids array<long>, labels array<string>, sizes array<int>, values binary, codes binary"


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (id, label, v) whose vector has no null or non-finite component and the most common length."""
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN sorts above infinity
    kept = vectors.where(finite)  # a null vector is neither
    length = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return kept.where(F.size("v") == (length.n if length else 0))


def _scaled(flat: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(flat.astype(float) * SCALE), -LARGEST, LARGEST).astype("i8")


def _encode(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors as codes into a dictionary of the block's values per dimension."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                rows = _scaled(part["v"].flatten().to_numpy(zero_copy_only=False)).reshape(len(part), -1)
                found = [np.unique(column, return_inverse=True) for column in rows.T]
                values = np.concatenate([np.zeros(0, "i8"), *(v for v, _ in found)])
                codes = np.array([c for _, c in found], np.uint16)  # a block has fewer rows than codes
                columns = [part["id"].to_pylist(), part["label"].to_pylist(), [len(v) for v, _ in found], values.tobytes(), codes.tobytes()]
                kinds = [pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds, strict=True)], ["ids", "labels", "sizes", "values", "codes"])

    return vectors.mapInArrow(encode, BLOCKS)


def _open(row: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary values of each dimension, and the codes (a row per dimension)."""
    values = np.split(np.frombuffer(row["values"], "i8"), np.cumsum(row["sizes"])[:-1]) if row["sizes"] else []
    return values, np.frombuffer(row["codes"], np.uint16).reshape(len(values), len(row["ids"]))


def _nearest(values: list[np.ndarray], codes: np.ndarray, book: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part (a row per part), and the squared distances added up over the parts."""
    chosen, error = np.zeros((parts, codes.shape[1]), "i8"), np.zeros(codes.shape[1], "i8")
    for p, dims in enumerate(np.array_split(np.arange(len(values)), parts)):
        distance = np.zeros((codes.shape[1], book.shape[1]), "i8")
        for d in dims:
            table = (values[d][:, None] - book[d]) ** 2
            distance += table[codes[d]]
        chosen[p] = distance.argmin(axis=1)  # the first of equals
        error += distance.min(axis=1)
    return chosen, error


def fit_codebooks(blocks: DataFrame, book: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Move the entries of ``book`` (dimension x entry) to the floored means of the parts nearest to them, ``rounds`` times."""
    for _ in range(rounds):
        given = book

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(given.shape, "i8"), np.zeros(given.shape, "i8")
            for batch in batches:
                for row in batch.to_pylist():
                    values, codes = _open(row)
                    chosen, _ = _nearest(values, codes, given, parts)
                    for p, dims in enumerate(np.array_split(np.arange(len(values)), parts)):
                        for d in dims:
                            times = np.bincount(codes[d] * given.shape[1] + chosen[p], minlength=len(values[d]) * given.shape[1]).reshape(-1, given.shape[1])
                            count[d] += times.sum(axis=0)
                            total[d] += values[d] @ times
            place = np.arange(given.size)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(count.ravel()), pa.array(total.ravel())], ["place", "n", "total"])

        sums = blocks.mapInArrow(add_up, "place long, n long, total long").groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        book = given.copy()
        for r in sums.where("n > 0").collect():  # one row per component of the codebooks
            book.ravel()[r.place] = r.total // r.n
    return book


def digest(book: np.ndarray, parts: int = PARTS) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    ordered = (str(x) for dims in np.array_split(np.arange(len(book)), parts) for entry in book[dims].T for x in entry.tolist())
    return hashlib.sha256(",".join(ordered).encode()).hexdigest()


def compress(vectors: DataFrame, vector: str, key: str = "vec_id", label: str = "label", parts: int = PARTS, entries: int = ENTRIES) -> DataFrame:
    """Code and error of each vector: the key, label, code, error, label_error and codebooks_sha256.

    ``code`` has two hex digits per part, the nearest entry's number.  ``error`` is the squared
    distance between the scaled vector and its code, ``label_error`` the sum of errors over
    equal labels (nulls together).  Codebooks start from the vectors with the smallest keys.

    Left out are rows without a vector, with a null or non-finite component, or with another
    length than most.  Lengths that don't divide evenly give parts that differ by one.
    Repeated rows count as often as they come; an empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    rows = _usable(vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("v")))
    first = rows.orderBy("id", "v").limit(entries).collect()
    book = _scaled(np.array([r.v for r in first], float)).reshape(len(first), -1).T if first else np.zeros((0, 1), "i8")
    blocks = scratch.write(_encode(rows), "blocks")
    book = fit_codebooks(blocks, book, parts)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chosen, error = _nearest(*_open(row), book, parts)
                texts = [bytes(c).hex() for c in chosen.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.string()), pa.array(texts, pa.string()), pa.array(error)], ["id", "label", "code", "error"])

    coded = scratch.write(blocks.mapInArrow(code, "id long, label string, code string, error long"), "coded")
    coded = coded.withColumn("same", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")))  # null labels meet, too
    totals = coded.groupBy("same").agg(F.sum("error").alias("label_error"))
    joined = hot_key_join(coded, totals, "same", hot=hot_keys(coded, "same"), spread_by=["id"])
    return joined.select(F.col("id").alias(key), F.col("label").cast(vectors.schema[label].dataType).alias(label), "code", "error", "label_error", F.lit(digest(book, parts)).alias("codebooks_sha256"))
