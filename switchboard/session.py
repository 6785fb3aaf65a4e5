"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app: str = "switchboard",
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    AQE coalesces small shuffle partitions, turns joins against small sides
    into broadcasts at run time, and splits skewed join partitions (one agent
    can hold a tenth of all contacts).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def small_batches(spark: SparkSession) -> None:
    """Let whole texts go to Python in batches of about 4 MB, unless the session sets a limit of its own.

    Spark's limit is 64 MB. An executor holds such a batch for every running
    task, several times over: as it grows, and on both sides.
    """
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, "4m")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local session a fresh folder is created
    and registered; on a cluster the setting is required, because a folder on
    one machine is not visible to the executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jsc = spark.sparkContext._jsc.sc()
        opt = jsc.getCheckpointDir()
        d = opt.get() if opt.isDefined() else None
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="switchboard-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the shared work folder; ``fresh`` adds a unique run folder."""
    base = checkpoint_dir(spark)
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return "/".join([base, *parts]) if parts else base


def table_path(spark: SparkSession, base: str, *parts: str) -> str:
    """The lasting place, under the shared work folder, of tables made from the folder ``base``.

    It is the same in every run, so a job that runs again replaces its tables,
    and readers find them.
    """
    base = base.rstrip("/")
    source = f"{base.rsplit('/', 1)[-1]}-{hashlib.sha256(base.encode()).hexdigest()[:12]}"
    return "/".join([checkpoint_dir(spark), "tables", source, *parts])


def is_local_path(path: str) -> bool:
    """True for plain file-system paths (no URI scheme, or ``file:``)."""
    return "://" not in path or path.startswith("file:")


def local_exists(path: str) -> bool:
    """Whether a plain file-system path exists (False for remote URIs)."""
    return is_local_path(path) and os.path.exists(path.replace("file://", "").replace("file:", ""))
