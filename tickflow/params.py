"""Job parameters and session helpers shared by batch and streaming jobs."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

MINUTE_MS = 60_000


@dataclass(frozen=True)
class JobParams:
    """Parameters of the ranking job.

    size_ms / slide_ms: sliding window size and slide (size a multiple of slide).
    delay_ms: watermark delay behind the greatest event time seen.
    ttl_ms: dedup retention on arrival time.
    top_n: ranks kept per window (ties at the cut included).
    epsilon: metrics within this distance of a rank group's first metric share its rank.
    """

    size_ms: int = 5 * MINUTE_MS
    slide_ms: int = MINUTE_MS
    delay_ms: int = 5_000
    ttl_ms: int = 10 * MINUTE_MS
    top_n: int = 20
    epsilon: float = 1e-9

    def __post_init__(self) -> None:
        if self.slide_ms <= 0 or self.size_ms <= 0:
            raise ValueError("window size and slide must be positive")
        if self.slide_ms > self.size_ms:
            raise ValueError(
                f"window slide ({self.slide_ms} ms) is larger than its size ({self.size_ms} ms)"
            )
        if self.size_ms % self.slide_ms:
            raise ValueError(
                f"window size ({self.size_ms} ms) must be a multiple of the slide ({self.slide_ms} ms)"
            )

    @property
    def windows_per_trade(self) -> int:
        return self.size_ms // self.slide_ms


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state: the session's spark.checkpoint.dir.

    A cluster must name a shared (distributed) folder there.  Only a local session may
    leave it unset: a fresh folder under the system temp dir is then taken and recorded
    on the session so later calls reuse it.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        conf_dir = tempfile.mkdtemp(prefix="tickflow-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan reads the same intermediate result several times (self
    joins of the scans): the copy is computed once, and its lineage is cut, so
    a lost executor does not recompute the upstream stages.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
