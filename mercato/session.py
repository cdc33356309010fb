"""Session-level helpers: the shared folder for checkpoints and intermediate tables.

Jobs that cut lineage or stage intermediate tables write them under the folder the
cluster names in ``spark.checkpoint.dir``.  The library never picks a machine-local
folder itself and never changes other session settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made: set[str] = set()  # scratch folders named by this process


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Falls back to the SparkContext's checkpoint folder, and registers the setting as
    that folder when none is set, so ``DataFrame.checkpoint()`` writes there too.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/mercato/{name}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`scratch_path` named in this process, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"not a scratch folder of this process: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)
