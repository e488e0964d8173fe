"""Session helpers: durable scratch space for lineage cuts and job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Fits that run at the same time.
FITS_AT_ONCE = 8


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Jobs that must cut lineage
    (global numbering, iterative training) write there.  On a cluster it must
    be set; a session on one machine gets a temporary folder if it isn't.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="gatesift-checkpoints-")  # one machine: any local folder is shared
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must stay identical
    between reads (for example range-partitioned numbering), and so that a
    lost executor only recomputes from the written files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Persist a deterministic intermediate that several jobs read.

    Unlike a checkpoint, a persisted table keeps its partitioning, so later
    joins and aggregates on the same key need no new shuffle; a lost
    executor's blocks are recomputed from the (deterministic) lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def run_together(spark: SparkSession, fits: list[Callable]) -> Iterator[Future]:
    """Starts fits from several threads and gives their outcomes in order.

    Iterative fits are long rows of short Spark jobs.  Side by side, they fill the cores that each of them leaves idle.
    If the caller stops early, fits that have not begun are dropped.
    """
    pool = ThreadPoolExecutor(FITS_AT_ONCE)
    try:
        yield from [pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits]
    finally:
        pool.shutdown(cancel_futures=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
