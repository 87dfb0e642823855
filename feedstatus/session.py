"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit these jobs: adaptive execution re-plans joins from the
# measured size of each shuffle (including switching to a broadcast join once a
# side is known to be small) and splits skewed partitions, which matters here
# because a single item key can carry a large share of the history.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about this size; set spark.sql.shuffle.partitions high
    # enough for the largest shuffle and let adaptive execution coalesce the rest.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "feedstatus", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder for job outputs.

    The folder comes from ``spark.checkpoint.dir``.  Only when that is unset and
    the session runs in local mode is a private folder created for the session
    (and registered as its checkpoint folder); on a cluster an unset setting is
    an error, because a machine-local folder is not visible to executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        key = sc.applicationId
        if key not in _LOCAL_WORK_DIRS:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="feedstatus-")
            sc.setCheckpointDir(os.path.join(_LOCAL_WORK_DIRS[key], "checkpoints"))
        base = _LOCAL_WORK_DIRS[key]
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])


def source_key(root: str) -> str:
    """Short stable name for an input folder, so outputs derived from different inputs never mix."""
    import hashlib

    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, empty folder name under :func:`work_dir` for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def new_version(path: str) -> str:
    """A new folder name under ``path`` for raw files, which a manifest points to; a rerun never mixes with earlier files."""
    return f"{path.rstrip('/')}/{uuid.uuid4().hex}"


def make_dir(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` unless it is there, so that readers find it even when nothing lands in it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Reads and streams that run inside list their files with two tasks per core, unless the session sets a number itself.

    By default each folder or file is listed by a task of its own, up to 10,000, which takes far longer than the listing.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) not in (None, "10000"):
        yield
        return
    spark.conf.set(key, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each write inside removes its shuffle files when it ends, for results that are only read from where they were written.

    By default shuffle files stay until the driver collects its garbage, so those of many steps fill the disk together.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its pandas functions.

    Once per session the package is zipped into the work folder and added with
    ``addPyFile`` (what ``spark-submit --py-files`` does).  When the work folder
    is not a local path, the package is expected to be installed on the
    executors or passed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    target = work_dir(spark, "code")
    if target.startswith("file:"):
        target = "/" + target[len("file:"):].lstrip("/")
    if "://" not in target:
        import zipfile
        from pathlib import Path

        package = Path(__file__).resolve().parent
        os.makedirs(target, exist_ok=True)
        archive = os.path.join(target, f"feedstatus-{uuid.uuid4().hex[:8]}.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for path in package.rglob("*.py"):
                z.write(path, os.path.join("feedstatus", str(path.relative_to(package))))
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df, *parts: str):
    """Write ``df`` once as a Parquet table in a new folder under the work folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes ``df`` a single time
    (a checkpoint of an unpersisted DataFrame computes it twice), and the files
    live in the shared folder, so a lost executor costs nothing to rebuild.
    """
    path = fresh_dir(df.sparkSession, "materialized", *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
