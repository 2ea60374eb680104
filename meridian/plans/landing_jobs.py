"""Landing of fetched source files and incremental maintenance of derived tables.

Each job keeps its state in tables below a caller-given folder: the landed
files, the current feature versions, and the applied-file log with the rollup
it produced.  Re-running a job over the same inputs, or after a stop, gives
the same tables: every step is an anti-join against what is already recorded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import parse_geojson
from ..operators import rollups
from ..operators.columns import latest_by, ranked
from ..operators.crs import normalize_geometry_crs
from ..operators.versions import change_log
from ..session import work_path
from ..sources.tables import read_table
from . import layers
from .standardize import clean_places

LANDED_COLUMNS = ["path", "landed_arrival_id", "landed_at", "size_bytes", "content_sha256", "size_mb",
                  "skipped_arrivals", "failed_arrivals"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per path: the first successful arrival by (fetched_at, arrival_id) and the arrival counts."""
    ok = F.col("http_status") == 200
    succeeded = arrivals.where(ok).select("path", "fetched_at", "arrival_id", "size_bytes", "content_sha256")
    first = latest_by(succeeded, ["path"], ["fetched_at", "arrival_id"], smallest=True).select(
        "path", F.col("arrival_id").alias("landed_arrival_id"), F.col("fetched_at").alias("landed_at"),
        "size_bytes", "content_sha256")
    counts = arrivals.groupBy("path").agg((F.count_if(ok) - 1).alias("skipped_arrivals"),
                                          F.count_if(~ok | F.col("http_status").isNull()).alias("failed_arrivals"))
    return first.join(counts, "path").select(
        "path", "landed_arrival_id", "landed_at", "size_bytes", "content_sha256",
        (F.col("size_bytes") / 1048576.0).alias("size_mb"), "skipped_arrivals", "failed_arrivals")


def land_files(spark: SparkSession, arrivals: DataFrame, table: str) -> DataFrame:
    """Append not-yet-landed paths to the landed-files table at ``table``; return the table."""
    new = first_arrivals(arrivals)
    if _exists(spark, table):
        new = new.join(spark.read.parquet(table).select("path"), "path", "left_anti")
    new.write.mode("append").parquet(table)
    return spark.read.parquet(table).select(*LANDED_COLUMNS)


def land_raw_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Land fetched source files once per path and report their landed size."""
    return land_files(spark, read_table(spark, data_dir, "file_arrivals"), table or work_path(spark, "landed"))


def _latest(df: DataFrame) -> DataFrame:
    return latest_by(df, ["ne_id"], ["landed_at", "source_file", "feature_index"])


def merge_feature_versions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert by ne_id: the version from the latest-landed file wins; source files are accumulated."""
    inc = incoming.groupBy("ne_id").agg(F.collect_set("source_file").alias("_files_new")).join(_latest(incoming), "ne_id")
    if current is None:
        return inc.withColumnRenamed("_files_new", "files")
    cur = current.withColumnRenamed("files", "_files_old")
    both = cur.unionByName(inc.withColumnRenamed("_files_new", "_files_old"))
    files = both.groupBy("ne_id").agg(F.array_distinct(F.flatten(F.collect_list("_files_old"))).alias("files"))
    return _latest(both.drop("_files_old")).join(files, "ne_id")


def latest_feature_versions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current version of every region feature id from the landed files, with its version count."""
    state = state_dir or work_path(spark, "features")
    landed = land_files(spark, read_table(spark, data_dir, "file_arrivals"), f"{state}/landed")
    rows = read_table(spark, data_dir, "admin_areas").dropDuplicates(["source_file", "feature_index"])
    incoming = rows.join(landed.select(F.col("path").alias("source_file"), "landed_at"), "source_file").select(
        "ne_id", "source_file", "feature_index", "adm1_code", "name", "geometry", "landed_at")
    current_path = f"{state}/current"
    current = spark.read.parquet(current_path) if _exists(spark, current_path) else None
    merged = merge_feature_versions(current, incoming)
    version = f"{state}/current_{uuid.uuid4().hex}"
    merged.write.parquet(version)
    out = spark.read.parquet(version)
    out.write.mode("overwrite").parquet(current_path)
    return out.select("ne_id", "source_file", "feature_index", "adm1_code", "name", "geometry",
                      F.size("files").cast("bigint").alias("versions"))


def region_changes(regions: DataFrame, landed: DataFrame) -> DataFrame:
    """For every landed version of a region feature, the columns that differ from the version before.

    A version is what one landed file holds of an ``ne_id``; if it holds several
    features of that id, the last one stands.  Rows of files that never landed
    are left out.  Shapes are compared in degrees and may move by a millionth of one.
    """
    files = landed.select(F.col("path").alias("source_file"), "landed_at")
    rows = regions.join(files, "source_file").withColumn("geometry", parse_geojson(F.col("geometry")))
    versions = latest_by(normalize_geometry_crs(rows), ["ne_id", "source_file"], ["feature_index"])
    compared = [c for c in regions.columns if c not in ("ne_id", "source_file", "feature_index", "crs")]
    return change_log(versions, "ne_id", ["landed_at", "source_file"], compared, 1e-6).select("ne_id", "version", "source_file", "landed_at", "changed")


def feature_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-delivery of a region feature changed."""
    return region_changes(read_table(spark, data_dir, "admin_areas"), land_raw_files(spark, data_dir))


def _merge_rollups(current: DataFrame | None, increment: DataFrame) -> DataFrame:
    keys = list(rollups.ROLLUP_KEYS)
    inc = increment.withColumnRenamed("admin_country", "admin")
    if current is None:
        merged = inc
    else:
        merged = current.withColumnRenamed("admin_country", "admin").unionByName(inc)
    return merged.groupBy(*keys).agg(F.sum("city_count").alias("city_count"),
                                     F.sum("sum_pop_max").alias("sum_pop_max")).withColumnRenamed("admin", "admin_country")


def incremental_rollup_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             files_per_step: int | None = None) -> DataFrame:
    """Keep a region rollup current by merging in place files as they are landed.

    Files are applied in landed order, each at most once: the applied-file log
    records every file together with the rollup version that includes it, and
    the current rollup is the one named by the last log entry.  A stop between
    writing a version and logging it leaves an unreferenced folder, and the
    rerun recomputes the same step, so nothing is counted twice.
    """
    state = state_dir or work_path(spark, "rollup")
    landed = land_files(spark, read_table(spark, data_dir, "file_arrivals"), f"{state}/landed")
    raw = read_table(spark, data_dir, "populated_places")
    place_files = raw.select(F.col("source_file").alias("path")).distinct()
    log_path = f"{state}/applied"
    todo = landed.join(place_files, "path").select("path", "landed_at")
    if _exists(spark, log_path):
        todo = todo.join(spark.read.parquet(log_path).select("path"), "path", "left_anti")
    # Pending files are numbered once, in landed order, from a checkpoint, so
    # the log appends below do not change the set; the driver only sees a count.
    pending = ranked(todo, [F.col("landed_at").asc(), F.col("path").asc()], name="_ord")
    n_pending = pending.count()
    regs = layers.regions(spark, data_dir)
    current_version, next_step = None, 0
    if _exists(spark, log_path):
        last = spark.read.parquet(log_path).orderBy(F.col("step").desc()).select("version", "step").first()
        if last:
            current_version, next_step = last["version"], int(last["step"]) + 1
    step = files_per_step or max(1, n_pending)
    for start in range(0, n_pending, step):
        batch = pending.where((F.col("_ord") > start) & (F.col("_ord") <= start + step)).select("path")
        places = clean_places(raw.join(batch.withColumnRenamed("path", "source_file"), "source_file", "left_semi"))
        increment = rollups.region_rollup(layers.pair_regions_places(regs, places))
        current = spark.read.parquet(current_version) if current_version else None
        version = f"{state}/rollup_{uuid.uuid4().hex}"
        _merge_rollups(current, increment).write.parquet(version)
        log_rows = batch.select("path", F.lit(version).alias("version"), F.lit(next_step).cast("long").alias("step"))
        log_rows.write.mode("append").parquet(log_path)
        current_version, next_step = version, next_step + 1
    if current_version is None:
        return spark.createDataFrame([], "admin_country string, admin1_name string, adm1_code string, city_count bigint, sum_pop_max double")
    return spark.read.parquet(current_version).select(
        "admin_country", "admin1_name", "adm1_code", F.col("city_count").cast("bigint"), F.col("sum_pop_max").cast("double"))
