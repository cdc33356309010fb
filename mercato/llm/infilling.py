"""Fill-in-the-middle texts: prefix, middle and suffix of a document change places.

The bytes of many documents are moved at once.  Word ends are scanned to find where each
document is cut.  Every piece between cuts moves by one displacement, so the changes of
displacement are put where pieces begin, and their running sum says for every byte how far it
moves.  One scatter then writes all outputs.  To restore the texts, the marks are found in the
outputs and the same sums drive a gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import byte_chunks

#: Marks ahead of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 42
#: Percentage of documents that are rearranged, and of those, that begin with the suffix.
INFILL_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_MARK = len(MARKS[0])
INFILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _moves(begins: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes moves, given where pieces begin (in order) and how far each moves."""
    changes = np.zeros(size + 1, "i8")
    np.add.at(changes, begins, np.diff(shifts, prepend=0))  # of pieces that begin together, the last one counts
    return np.cumsum(changes[:-1]) + np.arange(size)


def _strings(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(begins) - 1, [None, pa.py_buffer(begins.astype("i8")), pa.py_buffer(data)]).cast(pa.string())


def _word_cuts(data: np.ndarray, begins: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the bytes where its middle begins and ends.

    A word takes the white space ahead of it; white space at the end is a word of its own.
    """
    space, last = _SPACE[data], np.zeros(len(data), bool)
    last[begins[1:][np.diff(begins) > 0] - 1] = True
    ends = np.flatnonzero(last | ~space & np.append(space[1:], False)) + 1
    before = np.searchsorted(ends, begins, "right")
    n = np.diff(before)
    places = np.concatenate([[0], ends])
    one, other = one % (n + 1), other % (n + 1)
    return n, *(np.where(k, places[before[:-1] + k], begins[:-1]) for k in (np.minimum(one, other), np.maximum(one, other)))


def rearrange(data: np.ndarray, begins: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], infilled: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of all texts back to back, and where each begins."""
    start, end, (low, high) = begins[:-1], begins[1:], cuts
    prefix, middle, suffix = low - start, high - low, end - high
    out_begins = np.concatenate([[0], np.cumsum(end - start + len(MARKS) * _MARK * infilled)])
    own = out_begins[:-1] - start
    shifts = np.stack([
        own + infilled * np.where(suffix_first, 2 * _MARK + suffix, _MARK),
        own + infilled * (3 * _MARK + suffix),
        own + infilled * np.where(suffix_first, _MARK - prefix - middle, 2 * _MARK - middle),
    ], axis=1)  # of prefix, middle and suffix
    out = np.empty(out_begins[-1], np.uint8)
    out[_moves(np.stack([start, low, high], axis=1).ravel(), shifts.ravel(), len(data))] = data
    first = out_begins[:-1]
    marks = (first + np.where(suffix_first, _MARK + suffix, 0), first + np.where(suffix_first, 0, _MARK + prefix), first + 2 * _MARK + prefix + suffix)
    for mark, at in zip(MARKS, marks, strict=True):
        out[at[infilled][:, None] + np.arange(_MARK)] = np.frombuffer(mark.encode(), np.uint8)
    return out, out_begins


def put_back(data: np.ndarray, begins: np.ndarray, infilled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts of all outputs back to back, and where each begins."""
    start, end = begins[:-1], begins[1:]
    found = []
    for mark in MARKS:
        at = start.copy()
        window = np.ones(max(0, len(data) - _MARK + 1), bool)
        for k, byte in enumerate(mark.encode()):
            window &= data[k : k + len(window)] == byte
        hits = np.flatnonzero(window)
        row = np.searchsorted(begins, hits, "right") - 1
        inside = infilled[row] & (hits + _MARK <= end[row])
        at[row[inside]] = hits[inside]
        found.append(at)
    p, s, m = found
    suffix_first = s < p
    prefix, suffix = np.where(suffix_first, m - p, s - p) - _MARK, np.where(suffix_first, p - s, m - s) - _MARK
    prefix, suffix = prefix * infilled, suffix * infilled
    sizes = end - start - len(MARKS) * _MARK * infilled
    out_begins = np.concatenate([[0], np.cumsum(sizes)])
    first = out_begins[:-1]
    pieces = np.stack([first, first + prefix, first + sizes - suffix], axis=1)
    sources = np.stack([np.where(infilled, p + _MARK, start), np.where(infilled, m + _MARK, start), np.where(infilled, s + _MARK, start + sizes)], axis=1)
    return data[_moves(pieces.ravel(), (sources - pieces).ravel(), int(out_begins[-1]))], out_begins


def _form(text: Column, infill: Column, order: Column) -> Column:
    marked = text.contains(MARKS[0]) | text.contains(MARKS[1]) | text.contains(MARKS[2])
    return F.when((text == "") | marked | (infill % 100 >= INFILL_PERCENT), "plain").when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")


def infill(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Training text of each document: doc_id, n (words), form, prefix_chars, middle_chars and output.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, where the
    text stays as it is and has no pieces.  Empty and null texts are plain, and so are texts
    that hold a mark.  Cuts and forms depend on the seed and the id only; rows without an id
    share theirs.  Other columns are ignored, repeated rows come back repeated.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"), drawn[0].alias("one"), drawn[1].alias("other"), _form(text, drawn[2], drawn[3]).alias("form"))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, begins in byte_chunks(batch["text"]):
                doc_id, one, other, form = (batch[c][part] for c in ("doc_id", "one", "other", "form"))
                forms = np.array(form.to_pylist())
                plain = forms == "plain"
                n, *cuts = _word_cuts(data, begins, one.to_numpy(), other.to_numpy())
                out, out_begins = rearrange(data, begins, cuts, ~plain, forms == "spm")
                chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # bytes that begin a character
                sizes = [pa.array(chars[b] - chars[a], pa.int64(), mask=plain) for a, b in ((begins[:-1], cuts[0]), cuts)]
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(n, pa.int64()), form, *sizes, _strings(out, out_begins)], [c.split()[0] for c in INFILLED.split(", ")])

    return rows.mapInArrow(move, INFILLED)


def restore(infilled: DataFrame) -> DataFrame:
    """Add the documents' own texts as ``restored``, from ``output`` and ``form``."""
    schema = T.StructType([*infilled.schema.fields, T.StructField("restored", T.StringType())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, begins in byte_chunks(batch["output"]):
                texts = _strings(*put_back(data, begins, np.array(batch["form"][part].to_pylist()) != "plain"))
                yield pa.RecordBatch.from_arrays([*(c[part] for c in batch.columns), texts], schema.names)

    return infilled.mapInArrow(gather, schema)
