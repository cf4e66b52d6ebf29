"""Spark session settings and the shared work folder.

Jobs that store intermediate tables (decoded facts, product versions,
streaming progress) write them under the cluster's ``spark.checkpoint.dir``,
a folder every executor can reach.  The setting is read from the session; a
local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "kaiji", shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the filing jobs.

    AQE coalesces small shuffles and splits skewed join partitions (one very
    active filer can hold a large share of all facts).  Arrow batches stay
    small because a row of an archive table carries a whole ZIP file.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        # Call-site capture for DataFrame error messages costs several JVM
        # round trips per API call while a plan is being built.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored intermediate tables: ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and
    registered as the checkpoint folder.  On a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_KEY, None) or context_dir
    if configured:
        if not context_dir:
            # Set as a session setting after start-up: apply it so checkpoint() can use it.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="kaiji-work-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder for one run of ``name``."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings (``spark.sql.`` left out, ``__`` for a dot) that hold for the jobs run inside the block."""
    wanted = {f"spark.sql.{name.replace('__', '.')}": value for name, value in values.items()}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value in Python tasks.

    Executors then run this library's UDF code without having the package
    installed; installing it on the cluster works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
