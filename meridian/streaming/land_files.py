"""Landing source files from a stream of fetch records.

The first successful arrival per path is kept as streaming state (a minimum
over (fetched_at, arrival_id) per path), so a record with an earlier fetch
time that arrives in a later batch still wins and no watermark drops it.  The
landed-files table is replaced by the complete result after each batch, and
the checkpoint makes restarts land nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table, stream_table, table_path


def landed_from_stream(arrivals: DataFrame) -> DataFrame:
    """Streaming first-success-per-path aggregation."""
    ok = arrivals.where(F.col("http_status") == 200)
    first = ok.groupBy("path").agg(F.min(F.struct("fetched_at", "arrival_id", "size_bytes")).alias("f"))
    return first.select("path", F.col("f.arrival_id").alias("landed_arrival_id"), F.col("f.fetched_at").alias("landed_at"),
                        F.col("f.size_bytes").alias("size_bytes"))


def run_land_files(spark: SparkSession, source: str, schema, out_table: str, checkpoint: str,
                   max_files_per_trigger: int = 1) -> DataFrame:
    stream = stream_table(spark, source, schema, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_table)

    q = (landed_from_stream(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_table)


def stream_land_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Landed files computed from a stream over the fetch log."""
    state = state_dir or work_path(spark, "stream_land_files")
    schema = read_table(spark, data_dir, "file_arrivals").schema
    return run_land_files(spark, table_path(data_dir, "file_arrivals"), schema, f"{state}/landed", f"{state}/checkpoint")
