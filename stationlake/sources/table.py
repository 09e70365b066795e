"""Parquet tables that stay readable while they are rewritten.

Every write goes to a new ``commit=<n>`` folder and becomes visible only once its marker file
exists. An interrupted run leaves an uncommitted folder that readers ignore, and a table can be
overwritten from its own rows. This module never deletes data; :meth:`Table.obsolete_folders` lists
what can be removed. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from stationlake.functions.times import utc_date
from stationlake.operators.columns import column, union_by_name
from stationlake.operators.dates import DateRange, within
from stationlake.operators.joins import can_broadcast
from stationlake.session import (
    use_parquet_micros,
    run_concurrently,
    use_sortable_splits,
)
from stationlake.sources.filesystem import Folder

STORAGE_COLUMNS = ("commit", "commit_rank", "obs_year", "withdrawn")

_COMMIT_MARKER_FILE = "_commit.json"
_FILE_NAMES_SCHEMA = "file_name string"
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


class TableExistsError(FileExistsError):
    """Raised when a table already exists and overwriting was not requested."""


@dataclass(frozen=True)
class _Commit:
    """Commit marker metadata. Tells readers what the commit supersedes: all earlier commits,
    those from ``replaces_from`` onward, specific year partitions, or rows with matching ``keys``.
    """

    folder: str
    schema: dict
    batch_id: int | None
    file_lists: Sequence[str] = ()
    replaces_earlier: bool = False
    replaces_from: str | None = None
    replaces_years: Sequence[int] = ()
    keys: Sequence[str] = ()
    order: Sequence[str] = ()

    @property
    def is_batch(self) -> bool:
        return not (self.replaces_earlier or self.replaces_from or self.replaces_years)


class Table:
    """A Parquet table. If ``series`` gives an ID and a time column, it is partitioned by (UTC) year
    and sorted by ID and time, so that lookups prune most partitions and row groups.
    """

    keys: Sequence[str] = ()
    order: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, path: str, series: tuple[str, str] | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.series = series
        self._folder = Folder(spark, path)
        self._markers: dict[str, _Commit] = {}

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._commits())

    def last_batch_id(self) -> int | None:
        """Return the last committed micro-batch ID, or ``None`` if no stream has written one."""
        commits = self._commits()
        return commits[-1].batch_id if commits else None

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every loaded raw file, even if its rows were later removed."""
        return self._read_file_lists(self._commits())

    def read(
        self,
        years: tuple[int, int] | None = None,
        only: DataFrame | None = None,
        stretches: Sequence[DateRange] | None = None,
    ) -> DataFrame:
        """Read the current snapshot of the table.

        :param years: Read only this inclusive range of years.
        :param only: Read only the rows whose key columns match a row of this DataFrame.
        :param stretches: Read only these date ranges.
        """
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"There is no finished table at {self.path}.")
        df = self._scan(commits)
        if stretches is not None:
            df = within(df, self.series[1], stretches)
            date_bounds = (stretches[0][0], stretches[-1][1]) if stretches else ()
            years = years or [
                F.year(F.date_from_unix_date(F.lit(day))) for day in date_bounds
            ]
        if years:
            df = df.filter(F.col("obs_year").between(*years))
        if only is not None:
            matched_df = df.join(only, only.columns, "left_semi")
            df = matched_df.select(*map(column, df.columns))
        df = self._resolve_upserts(df, commits)
        if "withdrawn" in df.columns:
            df = df.filter("withdrawn IS NOT TRUE")
        return df.drop(*STORAGE_COLUMNS)

    def write(
        self, df: DataFrame, overwrite: bool = False, files: DataFrame | None = None
    ) -> DataFrame:
        """Write ``df`` as the table's full contents and return the new snapshot.

        :param files: The raw source files of the rows. If omitted, :meth:`loaded_files` is kept.
        """
        if not overwrite:
            self.require_absent()
        if files is None and any(commit.file_lists for commit in self._commits()):
            files = self.loaded_files()
        # Avoid small files: a task's daily rows span dozens of years, its sub-daily rows only a few.
        self._commit(df, files=files, regroup=self._is_daily(df), replaces_earlier=True)
        return self.read()

    def write_years(
        self,
        df: DataFrame,
        years: Collection[int],
        retained_df: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite only the given year partitions with ``df`` and return the new snapshot.

        :param retained_df: Existing rows to preserve in those years. As they are read from this
            table, they are already partitioned by year and are not shuffled.
        """
        if years:
            if self._is_daily(df):
                df = self._with_year(df, regroup=True).drop("obs_year")
            df = df if retained_df is None else union_by_name(retained_df, df)
            self._commit(df, replaces_years=sorted(years))
        return self.read()

    def append(
        self, df: DataFrame, batch_id: int | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Append ``df`` and return its rows as stored. Replaying a micro-batch is idempotent.

        :param files: The raw source files of the rows, marked as loaded atomically with the append.
        """
        if batch_id is None or batch_id != self.last_batch_id():
            self._commit(df, batch_id, files)
        return self._scan(self._commits()[-1:]).drop(*STORAGE_COLUMNS)

    def compact(self) -> None:
        """Compact the batches since the last compaction or write into a single sorted commit.

        Older commits are not rewritten, so the cost scales with the new rows, not the table size.
        """
        commits = self._commits()
        recent = list(
            itertools.takewhile(lambda commit: commit.is_batch, commits[::-1])
        )[::-1]
        if len(recent) < 2 or any(
            list(commit.keys) != list(self.keys) for commit in recent
        ):
            return
        df = self._resolve_upserts(self._scan(recent), recent).drop(
            "commit", "obs_year"
        )
        has_files = any(commit.file_lists for commit in recent)
        files = self._read_file_lists(recent) if has_files else None
        self._commit(df, files=files, regroup=True, replaces_from=recent[0].folder)

    def require_absent(self) -> None:
        """Raise :class:`TableExistsError` if the table exists."""
        if self.exists():
            raise TableExistsError(
                f"The table {self.path} exists; ask to overwrite it."
            )

    def obsolete_folders(self) -> list[str]:
        """List superseded and aborted commits for a retention job to delete once no longer read."""
        active = [commit.folder for commit in self._commits()]
        older = (
            name
            for name in self._folder.glob("commit=*")
            if active and name < active[-1]
        )
        return [f"{self._folder.uri}/{name}" for name in older if name not in active]

    def _commits(self) -> list[_Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        commits = []
        for marker in reversed(self._folder.glob(f"commit=*/{_COMMIT_MARKER_FILE}")):
            if (
                commits
                and commits[-1].replaces_from
                and marker > commits[-1].replaces_from
            ):
                continue
            if marker not in self._markers:
                self._markers[marker] = _Commit(
                    **json.loads(self._folder.read_text(marker))
                )
            commits.append(self._markers[marker])
            if commits[-1].replaces_earlier:
                break
        return commits[::-1]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        fields = {
            field.name.lower(): field
            for commit in commits
            for field in StructType.fromJson(commit.schema)
        }
        schema = StructType(list(fields.values())).add("commit", "integer")
        if self.series:
            schema.add("obs_year", "integer")
        folders = (f"{self._folder.uri}/{commit.folder}" for commit in commits)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.uri)
            .parquet(*folders)
        )
        for commit in commits:
            if commit.replaces_years:
                is_same_or_later = F.col("commit") >= int(
                    commit.folder.removeprefix("commit=")
                )
                df = df.filter(
                    is_same_or_later | ~F.col("obs_year").isin(commit.replaces_years)
                )
        return df

    def _resolve_upserts(self, df: DataFrame, commits: Sequence[_Commit]) -> DataFrame:
        """Keep only the latest rows for each upserted key, ranked by ``order`` and then commit."""
        first_upsert = next(
            (i for i, commit in enumerate(commits) if i and commit.keys), None
        )
        if first_upsert is None:
            return df
        keys = list(commits[first_upsert].keys)
        order = [*commits[first_upsert].order, "commit"]
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(*map(F.desc, order)))
        # Days per station are bounded, so it is safe to partition by station for downstream joins.
        by_station = self._is_daily(df) and set(keys) == set(self.series)

        def keep_latest(versions: DataFrame) -> DataFrame:
            # Repartition first, or Spark would sort within the scan tasks, which can be very large.
            partitioned_df = versions.repartition(
                *(self.series[:1] if by_station else keys)
            )
            ranked_df = partitioned_df.withColumn("commit_rank", rank)
            return ranked_df.filter("commit_rank = 1").drop("commit_rank")

        changed_keys = self._scan(commits[first_upsert:]).select(*keys)
        use_broadcast = not commits[0].is_batch and can_broadcast(changed_keys)
        if commits[0].keys and not use_broadcast:
            return keep_latest(df)
        # After a few small upserts, most of the table can skip both ranking and shuffling.
        changed_keys = F.broadcast(changed_keys) if use_broadcast else changed_keys
        unchanged_df, changed_df = (
            df.join(changed_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        return unchanged_df.union(keep_latest(changed_df)).select(
            *map(column, df.columns)
        )

    def _read_file_lists(self, commits: Sequence[_Commit]) -> DataFrame:
        folders = [
            f"{self._folder.uri}/{name}"
            for commit in commits
            for name in commit.file_lists
        ]
        if not folders:
            return self.spark.range(0).select(F.lit("").alias("file_name")).limit(0)
        return self.spark.read.schema(_FILE_NAMES_SCHEMA).parquet(*folders)

    def _commit(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        files: DataFrame | None = None,
        regroup: bool = False,
        **replace_options,
    ) -> None:
        commit_ids = [
            int(name.removeprefix("commit=")) for name in self._folder.glob("commit=*")
        ]
        commit = _Commit(
            f"commit={max(commit_ids, default=0) + 1:09d}",
            df.schema.jsonValue(),
            self.last_batch_id() if batch_id is None else batch_id,
            [] if files is None else [f"loaded/{uuid.uuid4().hex}"],
            keys=self.keys,
            order=self.order,
            **replace_options,
        )

        def write_rows() -> None:
            writer = df.write
            if self.series:
                df_with_year = self._with_year(df, regroup)
                sorted_df = df_with_year.sortWithinPartitions("obs_year", *self.series)
                writer = sorted_df.write.partitionBy("obs_year")
            codec = self.spark.conf.get(_CODEC_CONFIG_KEY, "zstd")
            with use_parquet_micros(df.sparkSession), use_sortable_splits(
                df.sparkSession
            ):
                writer.parquet(f"{self._folder.uri}/{commit.folder}", compression=codec)

        def write_file_list() -> None:
            file_names = files.select("file_name").hint("rebalance")
            file_names.write.parquet(f"{self._folder.uri}/{commit.file_lists[0]}")

        if files is None:
            write_rows()
        else:
            run_concurrently(self.spark, write_rows, write_file_list)
        self._folder.publish_text(
            f"{commit.folder}/{_COMMIT_MARKER_FILE}", json.dumps(asdict(commit))
        )

    def _with_year(self, df: DataFrame, regroup: bool) -> DataFrame:
        _, time_column = self.series
        obs_date = F.col(time_column) if self._is_daily(df) else utc_date(time_column)
        df_with_year = df.withColumn("obs_year", F.year(obs_date))
        if regroup:
            # Unlike repartitioning, rebalancing splits a skewed year into evenly sized files.
            df_with_year = df_with_year.hint("rebalance", "obs_year")
        return df_with_year

    def _is_daily(self, df: DataFrame) -> bool:
        return bool(self.series) and isinstance(
            df.schema[self.series[1]].dataType, DateType
        )


class KeyedTable(Table):
    """A table that supports upserts: new rows replace all stored rows with the same ``keys``.

    Upserts are merge-on-read: only changed rows are written, and readers resolve the versions. The
    latest upsert takes precedence, unless ``order`` specifies columns to rank by first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        series: tuple[str, str] | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, series)
        self.keys = list(keys)
        self.order = list(order)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, tombstone the other keys in ``touched``, and return all affected keys."""
        if touched is not None and self.exists():
            active_df = df.withColumn("withdrawn", F.lit(False))
            df = touched.join(active_df, self.keys, "full").fillna({"withdrawn": True})
        return self.append(df, batch_id).select(*self.keys).distinct()
