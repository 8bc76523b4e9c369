"""Writing layers as Parquet tables and reading them back with their declared types."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
ROWS_TOGETHER = 10_000  # from small files, on their way to Spark
NOT_IN_FOLDER_NAMES = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table. Overwrite (the default) makes a rerun leave the same table.

    Partitioned writes are dealt to `spark.sql.shuffle.partitions` tasks by ranges of the
    partition columns, then of a row hash: small partitions go to one task each and give one
    file, and a partition that holds a large share of the rows is split over several tasks.
    """
    if partition_by and mode == "overwrite":
        write_folders(df, path, partition_by)
    elif partition_by:
        by_range(df, partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def by_range(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *partition_by, F.xxhash64(*df.columns))


def folder_name(column: str, value: str | None) -> str:
    """The folder of a partition value, spelled as Spark reads it."""
    return f"{column}={NULL_FOLDER if value is None else NOT_IN_FOLDER_NAMES.sub(lambda c: f'%{ord(c[0]):02X}', value)}"


def write_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the table at `path` by `df`, with a folder per value of the partition columns.

    Made for tables of very many small folders: Spark's own writer starts a process for every file and
    folder it creates on a local or mounted disk. A file takes its final name, which is the same for each
    attempt of a task, once it is complete; `_SUCCESS` follows when all are there.
    """
    stored = [c for c in df.columns if c not in partition_by]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            values = list(zip(*(batch.column(c).to_pylist() for c in partition_by), strict=True))
            for value, rows in groupby(range(batch.num_rows), values.__getitem__):
                rows = list(rows)
                yield value, batch.slice(rows[0], len(rows)).select(stored)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        for value, parts in groupby(runs(batches), itemgetter(0)):
            folder = "/".join([root, *map(folder_name, partition_by, value)])
            store.create_dir(folder, recursive=True)
            temporary, (_, first) = f"{folder}/.{uuid.uuid4().hex}", next(parts)
            with pq.ParquetWriter(temporary, first.schema, filesystem=store) as file:
                file.write_batch(first)
                for _, more in parts:
                    file.write_batch(more)
            store.move(temporary, f"{folder}/{name}")
        yield from ()

    (df.where("false").write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy(*partition_by).parquet(path))
    values = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in partition_by]  # empty text has no folder name
    ordered = by_range(df.select(*stored, *values), partition_by).sortWithinPartitions(*partition_by)
    ordered.mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()
    store, root = fs.FileSystem.from_uri(path)
    store.open_output_stream(f"{root}/_SUCCESS").close()


def read_folders(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """The columns of `schema` from the table at `path`, which has a folder per value of the partition columns.

    Made for reading very many small folders whole: tasks list them and read their files, while Spark's own
    reader lists all files in the driver and takes some milliseconds for each. A filter on the result does not
    choose folders; for that, use `spark.read`.
    """
    stored = StructType([f for f in schema if f.name not in partition_by])
    arrow = spark.createDataFrame([], stored).limit(0).toArrow().schema
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                found = store.get_file_info(fs.FileSelector(folder, recursive=True))
                yield pa.RecordBatch.from_pydict({"file": pa.array(
                    [f.path for f in found if f.is_file and not f.base_name.startswith((".", "_"))], pa.string())})

    def parts(names: Iterator[str]) -> Iterator[tuple[list[str | None], pa.Table]]:
        store, _ = fs.FileSystem.from_uri(path)
        for name in names:
            texts = [folder.partition("=")[2] for folder in name.split("/")[-1 - len(partition_by):-1]]
            values = [None if text == NULL_FOLDER else unquote(text) for text in texts]
            with pq.ParquetFile(name, filesystem=store, coerce_int96_timestamp_unit="us") as file:
                for group in range(file.num_row_groups):
                    rows = file.read_row_group(group, arrow.names, use_threads=False)
                    yield values, rows if rows.schema.equals(arrow) else rows.select(arrow.names).cast(arrow)

    def joined(held: list[tuple[list[str | None], pa.Table]]) -> list[pa.RecordBatch]:
        rows = pa.concat_tables([part for _, part in held])
        part_of_row = np.repeat(np.arange(len(held)), [part.num_rows for _, part in held])
        for i, column in enumerate(partition_by):
            rows = rows.append_column(column, pa.array([values[i] for values, _ in held], pa.string()).take(pa.array(part_of_row)))
        return rows.combine_chunks().to_batches()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for part in parts(name for batch in batches for name in batch.column("file").to_pylist()):
            held.append(part)
            n += part[1].num_rows
            if n >= ROWS_TOGETHER:
                yield from joined(held)
                held, n = [], 0
        if held:
            yield from joined(held)

    store, root = fs.FileSystem.from_uri(path)
    folders = [(f.path,) for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory]
    listed = spark.createDataFrame(folders, "folder string").repartition(tasks).mapInArrow(files, "file string")
    found = StructType([*stored, *(StructField(column, StringType()) for column in partition_by)])
    rows = listed.repartition(tasks).mapInArrow(read, found)
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table; with `like`, use its schema so partition columns keep their types."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` and return the table as stored, which also cuts the plan's lineage."""
    write_table(df, path, mode, partition_by)
    return read_back(df.sparkSession, path, df)
