"""File-stream readers over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from ..sources.workspace import join_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table `name` as they appear in `tables_dir`. The table may be one
    file, several files or folders of part files, as long as each path starts with its name."""
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(join_path(tables_dir, f"{name}*.parquet"))


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source yields."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
