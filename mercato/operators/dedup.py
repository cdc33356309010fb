"""One row per key, chosen deterministically.

Exports can carry several rows for one id.  The rule used throughout the warehouse is
"the smallest attribute tuple": compare the non-key columns in column order, nulls
before values, text by code points.  ``min(struct(...))`` expresses exactly that and is
a partial (map-side) aggregate, so a key shared by millions of rows is reduced on every
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_row_per_key(df: DataFrame, keys: Sequence[str], attrs: Sequence[str] | None = None) -> DataFrame:
    """Keep, for each distinct key, the row with the smallest attribute tuple.

    Rows whose key is null form one group per null-containing key tuple, as in
    ``GROUP BY``.  Output columns are the keys followed by the attributes.
    """
    keys = list(keys)
    attrs = [c for c in df.columns if c not in keys] if attrs is None else list(attrs)
    if not attrs:
        return df.select(*keys).distinct()
    best = F.min(F.struct(*[F.col(c) for c in attrs])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in attrs])


def latest_row_per_key(df: DataFrame, key: str, times: Sequence[str]) -> DataFrame:
    """For each key, the row with the latest of its ``times``; of equally late ones, the smallest row.

    A row without any time is the earliest.  Times are zoneless timestamps.  Columns keep
    their order.
    """
    since = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {})"
    latest = F.greatest(*times) if len(times) > 1 else F.col(times[0])
    age = F.coalesce(-F.expr(since.format("_latest")), F.lit((1 << 63) - 1))
    row = F.struct(*[F.col(c) for c in df.columns])
    best = df.withColumn("_latest", latest).groupBy(key).agg(F.min(F.struct(age.alias("age"), row.alias("row"))).alias("_best"))
    return best.select("_best.row.*")
