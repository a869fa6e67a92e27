"""Distributed listing, reading and writing of Parquet tables with many small folders.

Spark's file source lists and commits such a table in a single process, and its per-file reader
or writer setup costs far more than processing the file's few rows. Here Spark only distributes
the paths or rows, and each task opens its own files with Arrow. Paths are relative to the table's
``root``.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import compute, fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formhouse.paths import resolve_path, touch
from formhouse.schema import Schema, to_ddl
from formhouse.task_files import open_folder, whole_file

FOLDER_COLUMN = "_folder"

_HIDDEN_PATH_PATTERN = re.compile("(^|/)[._]")
_BATCH_ROWS = 4_096
_BATCH_FILES = 256
_BATCH_BYTES = 8 << 20
_SINGLE_FETCH_BYTES = 1 << 20
# Below this row count, dictionary encoding and statistics take more space than they save.
_FEW_ROWS = 100
# The most shuffle partitions for which Spark tracks individual sizes, needed to detect large folders.
_FINE_PARTITIONS = 2_000
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

Batches = Iterator[pa.RecordBatch]


def list_top_level_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return the names of the non-hidden folders directly under ``root``, in ``FOLDER_COLUMN``."""
    root_uri = resolve_path(spark, root)

    def list_folders(batches: Batches) -> Batches:
        filesystem, base_path = open_folder(root_uri)
        for _ in batches:
            entries = filesystem.get_file_info(fs.FileSelector(base_path))
            folder_names = [info.base_name for info in entries if not info.is_file]
            visible_names = [
                name for name in folder_names if not _HIDDEN_PATH_PATTERN.search(name)
            ]
            yield pa.record_batch({FOLDER_COLUMN: pa.array(visible_names, pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(
        list_folders, f"{FOLDER_COLUMN} string"
    )


def filter_existing_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """Keep the rows whose ``FOLDER_COLUMN`` folder exists, checking each path without listing."""
    root_uri = resolve_path(folders_df.sparkSession, root)

    def filter_batches(batches: Batches) -> Batches:
        filesystem, base_path = open_folder(root_uri)
        for batch in batches:
            paths = [
                f"{base_path}/{folder}" for folder in batch[FOLDER_COLUMN].to_pylist()
            ]
            exists_mask = [
                info.type == fs.FileType.Directory
                for info in filesystem.get_file_info(paths)
            ]
            yield batch.filter(pa.array(exists_mask, pa.bool_()))

    return repartition_paths(folders_df, FOLDER_COLUMN).mapInArrow(
        filter_batches, folders_df.schema
    )


def read_folders(folders_df: DataFrame, root: str, schema: Schema) -> DataFrame:
    """Recursively read the given distinct folders, adding each file's folder as ``FOLDER_COLUMN``.

    Columns resolve by name and are null where a file lacks them. Files are listed lazily, when an
    action runs.
    """
    spark = folders_df.sparkSession
    root_uri = resolve_path(spark, root)
    arrow_schema = _to_arrow_schema(schema)

    def concat_chunks(chunks: list[pa.Table], chunk_folders: list[str]) -> Batches:
        table = pa.concat_tables(
            [arrow_schema.empty_table(), *chunks], promote_options="permissive"
        )
        chunk_indices = np.repeat(
            np.arange(len(chunks)), [len(chunk) for chunk in chunks]
        )
        arrays = [
            *table.combine_chunks().cast(arrow_schema).columns,
            pa.array(chunk_folders).take(chunk_indices),
        ]
        yield from pa.table(
            arrays, names=[*arrow_schema.names, FOLDER_COLUMN]
        ).to_batches()

    def read_files(batches: Batches) -> Batches:
        filesystem, base_path = open_folder(root_uri)
        columns = arrow_schema.names
        chunks = []
        chunk_folders = []
        buffered_bytes = 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                is_small = file.size() <= _SINGLE_FETCH_BYTES
                reader = parquet.ParquetFile(
                    pa.BufferReader(file.read_buffer()) if is_small else file
                )
                for chunk in reader.iter_batches(
                    _BATCH_ROWS, columns=columns, use_threads=False
                ):
                    chunks.append(pa.Table.from_batches([chunk]))
                    chunk_folders.append(posixpath.dirname(path))
                    buffered_bytes += chunk.get_total_buffer_size()
                    if buffered_bytes >= _BATCH_BYTES or len(chunks) >= _BATCH_FILES:
                        yield from concat_chunks(chunks, chunk_folders)
                        chunks, chunk_folders, buffered_bytes = [], [], 0
        if chunks:
            yield from concat_chunks(chunks, chunk_folders)

    # Make the size unknown, or Spark would estimate it from the paths and broadcast a whole table.
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "path string"
    )
    paths_df = repartition_paths(_list_data_files(folders_df, root_uri), "path").union(
        unknown_size_df
    )
    return paths_df.mapInArrow(read_files, to_ddl({**schema, FOLDER_COLUMN: "string"}))


def write_folders(df: DataFrame, root: str) -> None:
    """Append rows to their ``FOLDER_COLUMN`` folders as new files. Task retries reuse file names."""
    spark = df.sparkSession
    root_uri = resolve_path(spark, root, create=True)
    file_schema = _to_arrow_schema(dict(df.drop(FOLDER_COLUMN).dtypes))
    write_id = uuid.uuid4().hex

    def split_by_folder(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            folder_runs = compute.run_end_encode(batch[FOLDER_COLUMN])
            bounds = pairwise([0, *folder_runs.run_ends.to_pylist()])
            data = batch.select(file_schema.names).cast(file_schema)
            yield from zip(
                folder_runs.values.to_pylist(),
                (data[start:end] for start, end in bounds),
            )

    def write_files(batches: Batches) -> Batches:
        filesystem, base_path = open_folder(root_uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.parquet"
        for folder, group in groupby(split_by_folder(batches), itemgetter(0)):
            chunks = map(itemgetter(1), group)
            first_chunks = list(islice(chunks, 2))
            is_large = sum(map(len, first_chunks)) >= _FEW_ROWS
            with (
                whole_file(filesystem, f"{base_path}/{folder}/{file_name}") as file,
                parquet.ParquetWriter(
                    file,
                    file_schema,
                    use_dictionary=is_large,
                    write_statistics=is_large,
                    store_schema=False,
                ) as writer,
            ):
                for chunk in chain(first_chunks, chunks):
                    writer.write_batch(chunk)
        yield from ()

    sorted_df = _repartition_by_folder(df).sortWithinPartitions(FOLDER_COLUMN)
    sorted_df.mapInArrow(write_files, f"{FOLDER_COLUMN} string").write.format(
        "noop"
    ).mode("append").save()
    touch(spark, f"{root}/_SUCCESS")


def repartition_paths(paths_df: DataFrame, column: str) -> DataFrame:
    """Repartition paths across all cores. Size-based partitioning would put them in one task."""
    spark = paths_df.sparkSession
    return paths_df.repartition(spark.sparkContext.defaultParallelism, column)


def _repartition_by_folder(df: DataFrame) -> DataFrame:
    """Rebalance so that a small folder goes to one task and a large one is split across many.

    When Spark splits a skewed partition, every folder in it gets one file per split. Starting with
    many partitions means that only large folders cause a split, and AQE coalesces the rest.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    if all(conf.get(setting).lower() == "true" for setting in _AQE_COALESCE_SETTINGS):
        num_partitions = max(num_partitions, _FINE_PARTITIONS)
    return df.hint("rebalance", num_partitions, FOLDER_COLUMN)


def _list_data_files(folders_df: DataFrame, root_uri: str) -> DataFrame:
    def list_files(batches: Batches) -> Batches:
        filesystem, base_path = open_folder(root_uri)
        subtree_fs = fs.SubTreeFileSystem(base_path, filesystem)
        for batch in batches:
            selectors = [
                fs.FileSelector(folder, allow_not_found=True, recursive=True)
                for folder in batch[FOLDER_COLUMN].to_pylist()
            ]
            entries = chain.from_iterable(map(subtree_fs.get_file_info, selectors))
            file_paths = [info.path for info in entries if info.is_file]
            visible_paths = [
                path for path in file_paths if not _HIDDEN_PATH_PATTERN.search(path)
            ]
            yield pa.record_batch({"path": pa.array(visible_paths, pa.string())})

    return repartition_paths(
        folders_df.select(FOLDER_COLUMN), FOLDER_COLUMN
    ).mapInArrow(list_files, "path string")


def _to_arrow_schema(schema: Schema) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
