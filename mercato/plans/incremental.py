"""Incremental fact loading: append batches of new exports (for example one per month),
resuming after a stop without losing or repeating a batch.

Each batch writes its fact rows and its new calendar days into folders named after the
batch, then records the batch in a ledger.  The ledger entry is written last, so a
batch interrupted half-way is simply redone: its folders are overwritten, never
appended to twice.  A finished batch is skipped when offered again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DIM_DATE, FACT_ROW, cast_to
from ..sources.parquet import read_if_present
from . import star


class IncrementalFactLoader:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.base}/{name}")

    def finished(self) -> set[str]:
        """Ids of the batches recorded as finished (a small list)."""
        ledger = self._read("_ledger")
        return set() if ledger is None else {r.batch_id for r in ledger.select("batch_id").collect()}

    def load(self, batch_id: str, orders: DataFrame, items: DataFrame) -> bool:
        """Load one batch unless it is already finished; True when it was loaded now."""
        if batch_id in self.finished():
            return False
        fact = star.fact_rows(orders, items)
        fact.write.mode("overwrite").parquet(f"{self.base}/fact/batch={batch_id}")
        days = star.dim_date(orders)
        known = self._read("dim_date")
        if known is not None:
            known = known.where(F.col("batch") != F.lit(batch_id)).select("date_key")
            days = days.join(known, "date_key", "left_anti")
        days.write.mode("overwrite").parquet(f"{self.base}/dim_date/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite").parquet(
            f"{self.base}/_ledger/batch={batch_id}"
        )
        return True

    def run(self, batches: Iterable[tuple[str, DataFrame, DataFrame]]) -> list[str]:
        """Load batches in order, skipping finished ones; returns the ids loaded now."""
        return [bid for bid, orders, items in batches if self.load(bid, orders, items)]

    def fact(self) -> DataFrame:
        return cast_to(self.spark.read.parquet(f"{self.base}/fact"), FACT_ROW)

    def dim_date(self) -> DataFrame:
        return cast_to(self.spark.read.parquet(f"{self.base}/dim_date"), DIM_DATE)
