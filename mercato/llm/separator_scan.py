"""Document lengths of flat token files, found by scanning for the end-of-document id.

The files hold nothing but ids of a fixed width, back to back, and may break anywhere
between two ids, also within a document.  Each file is cut into blocks, a vectorised
comparison finds the end ids of a block, and a prefix scan over the blocks tells each of
them how many ids and documents came before it and where the open document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .binary_files import read_files, writer_order
from .staging import Scratch

BLOCK_BYTES = 1 << 20
BLOCKS = "file string, block int, n_ids long, ends array<int>"


def scan_documents(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents of the token files under ``path``, in the order of the partitions that wrote them.

    Returns doc_no (from 0), start (ids before the document over all files), n_tokens
    (without the end id) and ended.  Two end ids in a row enclose a document of no tokens.
    Ids after the last end id are one more document with ``ended`` false.  Empty files and
    folders give no rows.  A file is one task's work, so writers should bound its size.
    """
    scratch = Scratch(spark, "separators")
    if block_bytes % np.dtype(dtype).itemsize:
        raise ValueError("a block has to hold whole ids")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"], strict=True):
                data = memoryview(content.as_buffer())
                blocks = [np.frombuffer(data[at : at + block_bytes], dtype) for at in range(0, len(data), block_bytes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(blocks), pa.string()), pa.array(range(len(blocks)), pa.int32()), pa.array(map(len, blocks), pa.int64()),
                     pa.array([np.flatnonzero(b == end_id).astype("i4") for b in blocks], pa.list_(pa.int32()))],
                    ["file", "block", "n_ids", "ends"],
                )

    blocks = scratch.write(read_files(spark, path).mapInArrow(find, BLOCKS), "blocks")

    def scan(rows: DataFrame, earlier, ids: str, docs: str, last: str) -> DataFrame:
        """Add what lies before each row: ids, documents, and the position after the last end id."""
        return (
            rows.withColumn("ids_before", F.coalesce(F.sum(ids).over(earlier), F.lit(0)))
            .withColumn("docs_before", F.coalesce(F.sum(docs).over(earlier), F.lit(0)))
            .withColumn("open_from", F.max(F.col("ids_before") + F.col(last)).over(earlier))
        )

    until = (Window.unboundedPreceding, -1)
    own = blocks.withColumn("n_docs", F.size("ends")).withColumn("last", F.try_element_at("ends", F.lit(-1)) + 1)
    in_file = scan(own, Window.partitionBy("file").orderBy("block").rowsBetween(*until), "n_ids", "n_docs", "last")
    files = in_file.groupBy("file").agg(
        F.sum("n_ids").alias("file_ids"), F.sum("n_docs").alias("file_docs"), F.max(F.col("ids_before") + F.col("last")).alias("file_last")
    )
    # One row per file: the second level of the scan.
    ahead = scan(files, Window.orderBy(*writer_order()).rowsBetween(*until), "file_ids", "file_docs", "file_last").select(
        "file", F.col("ids_before").alias("ids_ahead"), F.col("docs_before").alias("docs_ahead"), F.col("open_from").alias("open_ahead")
    )
    placed = in_file.join(ahead, "file").select(
        F.transform("ends", lambda e: e + F.col("ids_before") + F.col("ids_ahead")).alias("ends"),
        (F.col("docs_before") + F.col("docs_ahead")).alias("first_doc"),
        F.coalesce(F.col("open_from") + F.col("ids_ahead"), "open_ahead", F.lit(0)).alias("open_from"),
    )
    documents = placed.select("first_doc", "open_from", "ends", F.posexplode("ends").alias("k", "end")).select(
        (F.col("first_doc") + F.col("k")).alias("doc_no"),
        F.when(F.col("k") == 0, F.col("open_from")).otherwise(F.try_element_at("ends", F.greatest("k", F.lit(1))) + 1).alias("start"), "end",
    )
    tail = files.agg(F.sum("file_ids").alias("end"), F.sum("file_docs").alias("doc_no")).crossJoin(
        documents.agg((F.max("end") + 1).alias("start"))
    ).select("doc_no", F.coalesce("start", F.lit(0)).alias("start"), "end").where("end > start")
    return documents.withColumn("ended", F.lit(True)).unionByName(tail.withColumn("ended", F.lit(False))).select(
        "doc_no", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended"
    )
