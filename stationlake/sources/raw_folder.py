"""Read folders of raw station files as DataFrames of ``file_name, received_at, file_text``.

The parsers accept any DataFrame with that schema, so a Parquet archive of small files can be loaded
without unpacking it. ``received_at`` is the file's modification time unless the optional
``<folder>.arrivals`` table overrides it, since copying to an object store resets file timestamps.
"""

from __future__ import annotations

import itertools
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.columns import union_by_name
from stationlake.session import materialize, using_settings
from stationlake.sources.filesystem import Folder, resolve_arrow_location

_BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ARRIVALS_SCHEMA = "file_name string, received_at timestamp"
_LISTING_SCHEMA = (
    "file_name string, size_bytes long, received_at timestamp, is_folder boolean"
)

_ENTRIES_PER_BATCH = 10_000
_MAX_TASKS_PER_FOLDER = 64
_TEXT_BYTES_PER_BATCH = 1 << 22
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def is_data_file(file_name: Column) -> Column:
    """Return whether a path relative to a raw folder is a top-level ``.csv`` file."""
    return file_name.endswith(".csv") & ~file_name.contains("/")


def require_folders(spark: SparkSession, *folders: str) -> None:
    """Raise :class:`FileNotFoundError` listing any raw folders that do not exist."""
    missing = [folder for folder in folders if not Folder(spark, folder).exists()]
    if missing:
        raise FileNotFoundError(
            f"No raw data: create {' and '.join(missing)} and put the stations' CSV files there."
        )


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List all files under a folder, including the empty and hidden ones that Spark's sources skip.

    The tree is traversed breadth-first, with each level's folders distributed across all tasks. If
    a level has few folders, each is sharded across several tasks by a hash of its entry names.
    """
    uri = Folder(spark, folder).uri
    num_tasks = spark.sparkContext.defaultParallelism

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_location(uri)
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            entries = _entries(
                filesystem, f"{root}/{shard['prefix']}", shard["id"], shard["shares"]
            )
            for chunk in itertools.batched(entries, _ENTRIES_PER_BATCH):
                columns = {
                    "file_name": [shard["prefix"] + entry.base_name for entry in chunk],
                    "size_bytes": [entry.size or 0 for entry in chunk],
                    "received_at": pa.array(
                        (e.mtime for e in chunk), pa.timestamp("us", "UTC")
                    ),
                    "is_folder": [not entry.is_file for entry in chunk],
                }
                yield pa.record_batch(columns)

    num_shards = min(num_tasks, _MAX_TASKS_PER_FOLDER)
    shards = spark.range(0, num_shards, 1, num_shards).selectExpr(
        "id", "'' AS prefix", f"{num_shards} AS shares"
    )
    if not recursive:
        # Hint a sort-merge join, as Spark would estimate the listing's size from its tiny input.
        return (
            shards.mapInArrow(list_shards, _LISTING_SCHEMA)
            .filter("NOT is_folder")
            .drop("is_folder")
            .hint("merge")
        )
    levels = []
    while True:
        levels.append(
            materialize(shards.mapInArrow(list_shards, _LISTING_SCHEMA), "listing")
        )
        subfolders = levels[-1].filter("is_folder")
        if not (num_folders := subfolders.count()):
            return union_by_name(*levels).filter("NOT is_folder").drop("is_folder")
        num_shards = min(max(1, num_tasks // num_folders), _MAX_TASKS_PER_FOLDER)
        shards = subfolders.selectExpr(
            f"explode(sequence(0, {num_shards - 1})) AS id",
            "file_name || '/' AS prefix",
            f"{num_shards} AS shares",
        ).repartition(num_tasks)


def _entries(
    filesystem: fs.FileSystem, folder: str, shard_id: int, num_shards: int
) -> Iterator[fs.FileInfo]:
    """Yield one shard of a folder's entries. Remote listings include sizes and are not sharded."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            shard_entries = (
                e
                for e in entries
                if zlib.crc32(os.fsencode(e.name)) % num_shards == shard_id
            )
            file_infos = (filesystem.get_file_info(e.path) for e in shard_entries)
            yield from (
                info
                for info in file_infos
                if info.is_file or info.type == fs.FileType.Directory
            )
    elif shard_id == 0:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def read_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's non-empty data files, one row per file."""
    require_folders(spark, folder)
    files = _load_data_files(spark.read, Folder(spark, folder).uri)
    if (hidden_files := list_hidden_file_names(spark, folder)) is not None:
        files = files.unionByName(
            read_named_files(materialize(hidden_files, "hidden-files"), folder)
        )
    return with_arrival_times(files, folder)


def read_listed_files(
    spark: SparkSession, paths: Iterable[str] | DataFrame
) -> DataFrame:
    """Read exactly the listed files, regardless of their location or name.

    :param paths: Paths or URIs, which become the ``file_name`` and are numbered from 1 in
        ``list_position``; or a DataFrame with a full URI in ``path``, whose other columns are
        preserved. Paths are not deduplicated.
    :raises FileNotFoundError: If a listed path is not a file. The message includes the path.
    """
    if not isinstance(paths, DataFrame):
        rows = [
            (Folder(spark, path).uri, str(path), n)
            for n, path in enumerate(paths, start=1)
        ]
        paths = spark.createDataFrame(
            rows, "path string, file_name string, list_position long"
        )

    @F.arrow_udf("timestamp")
    def get_modification_times(uris: pa.Array) -> pa.Array:
        infos = (
            filesystem.get_file_info(path)
            for filesystem, path in _resolve_arrow_locations(uris)
        )
        return pa.array(
            (e.mtime if e.is_file else None for e in infos), pa.timestamp("us", "UTC")
        )

    paths = paths.withColumn("modified_at", get_modification_times("path"))
    paths = materialize(paths, "listed-files")
    if (
        missing_path := paths.filter("modified_at IS NULL")
        .agg(F.min("path"))
        .first()[0]
    ):
        raise FileNotFoundError(f"The listed file {missing_path} does not exist.")
    defaults = {"file_name": F.col("path"), "received_at": F.col("modified_at")}
    paths = paths.withColumns(
        {n: value for n, value in defaults.items() if n not in paths.columns}
    )
    return _with_file_text(paths.drop("modified_at"))


def read_named_files(file_names: DataFrame, folder: str) -> DataFrame:
    """Add ``file_text``, read from ``folder``, to rows of ``file_name`` and ``received_at``."""
    path = F.concat(
        F.lit(Folder(file_names.sparkSession, folder).uri + "/"), "file_name"
    )
    return _with_file_text(file_names.withColumn("path", path))


def _with_file_text(paths: DataFrame) -> DataFrame:
    """Replace ``path`` with ``file_text``, repartitioning first to avoid shuffling file contents."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, (filesystem, path) in enumerate(
                _resolve_arrow_locations(batch["path"]), start=1
            ):
                with filesystem.open_input_stream(path, compression=None) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _TEXT_BYTES_PER_BATCH or end == len(batch):
                    rows = batch[end - len(contents) : end]
                    yield rows.append_column(
                        "file_text", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    partitioned_df = paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "path"
    )
    contents_df = partitioned_df.mapInArrow(
        read_contents, f"{paths.schema.toDDL()}, file_text binary"
    )
    return contents_df.withColumn("file_text", F.col("file_text").cast("string")).drop(
        "path"
    )


def watch_file_names(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the names of a folder's new data files, except for :func:`list_hidden_file_names`."""
    require_folders(spark, folder)
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_data_files(reader, Folder(spark, folder).uri).drop("file_text")


def with_arrival_times(files: DataFrame, folder: str) -> DataFrame:
    """Override ``received_at`` with the latest time in the folder's arrivals table, if any."""
    spark = files.sparkSession
    arrival_log = Folder(spark, f"{Folder(spark, folder).uri}.arrivals")
    if not arrival_log.exists():
        return files
    arrivals = spark.read.schema(_ARRIVALS_SCHEMA).parquet(arrival_log.uri)
    latest_arrivals = arrivals.groupBy("file_name").agg(
        F.max("received_at").alias("logged_at")
    )
    joined_df = files.join(latest_arrivals, "file_name", "left")
    return joined_df.withColumn(
        "received_at", F.coalesce("logged_at", "received_at")
    ).drop("logged_at")


def unpack(archive: DataFrame, folder: str) -> None:
    """Restore archived files into a raw folder and record their arrival times.

    Executors stage each file and then move it into place, so tasks can be retried and a stream
    watching the folder never sees a partial file. Existing files are never overwritten.
    """
    uri = Folder(archive.sparkSession, folder).uri
    filesystem, root = resolve_arrow_location(uri)
    staging_dir = f"{root}.incoming"
    filesystem.create_dir(root)
    filesystem.create_dir(staging_dir)

    def restore_file(name: str, content: pa.Buffer) -> None:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a path within the raw folder.")
        staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
        target_path = f"{root}/{name}"
        if filesystem.get_file_info(target_path).type != fs.FileType.NotFound:
            with filesystem.open_input_file(target_path) as existing:
                if existing.read_buffer() != content:
                    raise FileExistsError(
                        f"{target_path} is already there with other content."
                    )
            return
        with filesystem.open_output_stream(staging_path) as stream:
            stream.write(content)
        if "/" in name:
            filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(staging_path, target_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
                restore_file(name, text.as_buffer())
            yield batch.select(["file_name", "received_at"])

    # Limit the batch size: a reused Python worker retains the memory of its largest batch.
    with using_settings(
        archive.sparkSession, {_ARROW_BATCH_BYTES_CONF: str(_TEXT_BYTES_PER_BATCH)}
    ):
        archive.mapInArrow(write_files, _ARRIVALS_SCHEMA).write.mode("append").parquet(
            f"{uri}.arrivals"
        )


def _load_data_files(reader, uri: str) -> DataFrame:
    # recursiveFileLookup disables partition discovery from subfolder names.
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILES_SCHEMA)
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(uri)
        .filter(~F.col("_metadata.file_name").contains(":"))
    )
    return files.select(
        F.substr("path", F.lit(len(uri) + 2)).alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").cast("string").alias("file_text"),
    ).filter(is_data_file(F.col("file_name")))


def data_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``received_at`` of a folder's non-empty data files."""
    require_folders(spark, folder)
    listing = list_files(spark, folder, recursive=False)
    is_loadable = is_data_file(F.col("file_name")) & (F.col("size_bytes") > 0)
    return listing.filter(is_loadable).drop("size_bytes")


def list_hidden_file_names(spark: SparkSession, folder: str) -> DataFrame | None:
    """List any data files Spark's sources can't read due to a leading ``.`` or ``_`` or a colon."""
    if not Folder(spark, folder).has_name("{,[._]*,*:*}.csv"):
        return None
    return data_file_names(spark, folder).filter(F.col("file_name").rlike(r"\A[._]|:"))


def _resolve_arrow_locations(uris: pa.Array) -> Iterator[tuple[fs.FileSystem, str]]:
    """Yield each URI's filesystem and path, caching :func:`resolve_arrow_location` per folder."""
    location_cache = {}
    for uri in uris.to_pylist():
        folder, _, name = uri.rpartition("/")
        if folder not in location_cache:
            location_cache[folder] = resolve_arrow_location(folder)
        filesystem, root = location_cache[folder]
        yield filesystem, f"{root}/{name}"
