"""Token sequences as length-delimited binary records, with an offset index.

A record is: length of the payload (8 bytes), masked checksum of those bytes (4), payload,
masked checksum of the payload (4), and a line feed.  The payload is the document id
(8 bytes, the smallest integer for null) and the token ids.  Numbers are little-endian.
Checksums are CRC-32, rotated by 15 bits plus a constant, so that a record inside a record
doesn't carry a checksum of itself.

Files hold the documents in ascending order of id.  The index, a table of its own, says
where each record lies, so a reader can visit them in any order without scanning.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .binary_files import read_files, write_bytes, writer_order
from .token_ids import WORDS_KEPT, encoder, forget_encoder
from .workers import give_back_memory

NO_ID = -(1 << 63)
HEAD, TAIL = 12, 5
INDEX = "doc_id long, file string, offset long, length long, start long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload)), b"\n"))


def unframe(data: bytes | memoryview, at: int) -> tuple[memoryview, int]:
    """Payload of the record at an offset, and the offset of the next one; raises if either is damaged."""
    view = memoryview(data)
    size, check = struct.unpack_from("<QI", view, at)
    if masked_crc(view[at : at + 8]) != check:
        raise ValueError(f"damaged record length at byte {at}")
    payload = view[at + HEAD : at + HEAD + size]
    end = at + HEAD + size
    if len(payload) < size or masked_crc(payload) != struct.unpack_from("<I", view, end)[0] or view[end + 4] != 10:
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + TAIL


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, escape: bool = False, words_kept: int = WORDS_KEPT) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending order of id.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` closes every document.  A
    null text is empty and gives a record with the end id alone; null ids come first.  Rows
    with the same id are ordered by text.  Other columns are ignored.  With ``escape``, names
    of special tokens in texts are plain characters instead of those tokens.  ``words_kept``
    trades memory of the workers for speed.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer, escape, words_kept)
        end = np.array([end_id], enc.dtype).tobytes()
        for batch in batches:
            for rows, tokens in enc.encode_parts(batch["text"]):
                ids = batch["doc_id"][rows].to_pylist()
                records = [frame(struct.pack("<q", NO_ID if i is None else i) + t + end) for i, t in zip(ids, tokens, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
            give_back_memory()

    # Texts are shuffled rather than token ids: the ranges then need one encoding, not two.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_bytes(ordered.mapInArrow(encode, "record binary"), "record", "\n", path)


def index_records(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """Check every record of the files and return where it lies (``INDEX``).

    ``start`` counts the token ids of all documents before; ``width`` is the bytes of an id.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"], strict=True):
                rows, data, at, start = [], content.as_buffer(), 0, 0
                while at < len(data):
                    payload, following = unframe(data, at)
                    ids = np.frombuffer(payload[8:], f"<u{width}").astype("<u4")
                    doc_id = struct.unpack_from("<q", payload)[0]
                    rows.append((None if doc_id == NO_ID else doc_id, file, at, following - at, start, len(ids), zlib.crc32(ids)))
                    at, start = following, start + len(ids)
                columns = zip(*rows, strict=True) if rows else [[]] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), pa.string() if k == 1 else pa.int64()) for k, c in enumerate(columns)], [f.split()[0] for f in INDEX.split(", ")]
                )

    return read_files(spark, path).mapInArrow(scan, INDEX)


def with_global_start(index: DataFrame) -> DataFrame:
    """Turn ``start`` within a file into ``start`` over all files; one row per file is summed up in order."""
    before = Window.orderBy(*writer_order()).rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ahead"))
    return index.join(files, "file").withColumn("start", F.col("start") + F.col("ahead")).drop("ahead")


def read_shuffled(spark: SparkSession, path: str, index: DataFrame, seed: int, width: int = 2) -> DataFrame:
    """Records named by ``index`` in random order within and across files: doc_id and ids.

    Only the indexed bytes are decoded; the order depends on the seed and the offsets alone.
    """
    spots = index.groupBy("file").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("file", "offset", F.lit(seed)).alias("key"), "offset"))).alias("spots"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch["content"], batch["offsets"].to_pylist(), strict=True):
                payloads = [unframe(content.as_buffer(), at)[0] for at in offsets]
                ids = [struct.unpack_from("<q", p)[0] for p in payloads]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None if i == NO_ID else i for i in ids], pa.int64()),
                     pa.array([np.frombuffer(p[8:], f"<u{width}").astype("i4") for p in payloads], pa.list_(pa.int32()))], ["doc_id", "ids"],
                )

    files = read_files(spark, path).join(spots, "file").orderBy(F.xxhash64("file", F.lit(seed)))
    return files.select("content", F.col("spots.offset").alias("offsets")).mapInArrow(read, "doc_id long, ids array<int>")
