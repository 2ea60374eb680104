"""Session-level helpers: shared work folders and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the jobs rely on; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables and lineage cuts below it, so they survive
    executor loss.  It must be set on the session; no local fallback is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared folder for one run of one job."""
    return "/".join([shared_dir(spark), "meridian", *parts, uuid.uuid4().hex])


def apply_recommended(spark: SparkSession) -> None:
    """Set adaptive execution and UTC time where the session has no value yet."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Zips the package next to the job's other files below the shared folder and
    registers it with ``addPyFile``; deployments that already ship it with
    ``--py-files`` can skip this.
    """
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_path(spark, 'pyfiles')}/meridian.zip")
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(buf.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(target.toString())
    _SHIPPED.add(app)


def spread(df, min_partitions: int | None = None):
    """Round-robin a DataFrame over the cluster's cores when its scan yields fewer partitions.

    Large inputs already arrive in many file splits, so this is a no-op there;
    small single-file inputs otherwise keep one core busy through every
    Python stage and the join.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
