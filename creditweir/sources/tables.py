"""Versioned Parquet tables that stay readable during full or per-partition overwrites.

Overwriting a Parquet folder in place deletes its data first. Instead, Spark writes to a new folder
and the write is committed by a small version file that maps each daily partition to its folder. A
failed write leaves the table unchanged. Each table supports one writer at a time.

Late-arriving events change a few rows in nearly every partition. These changes can be stored in one
small corrections table that is joined with the base files at read time (merge-on-read).
"""

import json
import logging
import secrets
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditweir.session import run_concurrently
from creditweir.sources import schemas
from creditweir.sources.folders import NO_CHECKSUM_FILES, Folder, StorageUsage

logger = logging.getLogger(__name__)

_DAY_COLUMN = "partition_date"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_TARGET_FILE_BYTES = 128 * 2**20
_FILE_OPTIONS = NO_CHECKSUM_FILES | {"compression": "zstd"}
_CORRECTIONS_PER_FILE = 50_000
_MAX_LIGHT_DAY_ROWS = 500_000
_MAX_CACHED_FOLDERS = 10_000


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition column (by UTC date) and sort order within each partition.

    ``digest`` is a string expression stored with every row but excluded from regular reads. It
    lets a job identify a large payload without reading it. With ``inherits_order``, the source
    files already have the same layout, so the table is written without a shuffle.
    """

    schema: StructType
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    digest: str | None = None
    inherits_order: bool = False


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table version. Version 0 means the table was never written.

    ``corrected_days`` holds the correction count per day, which only grows until a rewrite.
    """

    number: int = 0
    folder: str | None = None
    day_folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, int | None] = field(default_factory=dict)
    corrected_days: dict[str, int] = field(default_factory=dict)
    correction_folder: str | None = None
    correction_key: str | None = None

    def uncorrected(self) -> "Version":
        """Return a copy of this version that reads only the base files, without corrections."""
        return replace(self, corrected_days={})


class Corrections(NamedTuple):
    """Merge-on-read deletes and inserts, with their combined row count per day.

    A base row is superseded by any correction with the same ``key`` and day, so the tombstones in
    ``withdrawn`` contain only the key and the partition column.
    """

    key: str
    withdrawn: DataFrame
    added: DataFrame
    per_day: dict[str, int]


class AllDays(tuple[str, ...]):
    """All days in a write, largest first. The type signals that no partition needs splitting."""


def day_partition_expr(column: str) -> str:
    """Return a SQL expression for the daily partition value of a timestamp or date column."""
    return f"coalesce(string(to_date({column})), '{_NULL_DAY}')"


def days_predicate(column: str, days: Collection[str]) -> str:
    """Return a SQL predicate that filters a timestamp or date column to the given days."""
    return (
        f"{day_partition_expr(column)} IN ({', '.join(map(repr, sorted(days)))})"
        if days
        else "false"
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.range(0).limit(0).to(schema)


def distinct_days(rows: DataFrame, day: str) -> set[str]:
    """Collect a day expression's distinct values. The date range bounds the result size."""
    return {row[0] for row in rows.selectExpr(day).distinct().collect()}


def count_rows_per_day(rows: DataFrame, column: str) -> dict[str, int]:
    """Return row counts keyed by the daily partition value of a timestamp or date column."""
    counts_df = rows.groupBy(F.to_date(column).alias("day")).count()
    return dict(counts_df.selectExpr(day_partition_expr("day"), "count").collect())


def days_within_row_limit(counts: Mapping[str, int], max_rows: int) -> Collection[str]:
    """Return the days with at most ``max_rows`` rows, as ``AllDays`` if every day qualifies."""
    days = sorted(
        (day for day in counts if counts[day] <= max_rows),
        key=lambda d: (-counts[d], d),
    )
    return AllDays(days) if days and len(days) == len(counts) else days


class Table:
    """Base class for log and snapshot tables, providing reads, creation and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._home = Folder(spark, path)
        self._last_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Load the metadata for the given version number (default: current)."""
        number = self._current_number() if number is None else number
        if not number:
            return Version()
        return Version(**json.loads(self._home.read_text(_version_file(number))))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current_number() > 0

    def days(self) -> list[str]:
        """List the daily partitions that contain data, oldest first."""
        version = self.version()
        return sorted({*self._day_places(version), *version.corrected_days})

    def read(
        self, days: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given days (default: all). Other partitions are pruned before file listing."""
        return self._read(self._places(version or self.version(), days))

    def read_dates(self, first: date, last: date) -> DataFrame:
        """Read only the partitions for UTC dates ``first`` to ``last``, inclusive."""
        if not self.layout.partition_by:
            raise ValueError(f"{self.path} is not partitioned by day")
        return self.read({day for day in self.days() if str(first) <= day <= str(last)})

    def read_with_digest(self) -> DataFrame:
        """Read all rows, including the layout's ``digest`` column."""
        schema = schemas.struct(self.layout.schema, digest="string")
        return self._read(self._places(self.version()), schema)

    def usage(self, days: Collection[str] | None = None) -> dict[str, StorageUsage]:
        """Return the file count and size for each of the given days (default: all)."""
        paths = self._day_places(self.version())
        return {
            d: self._home.usage(*paths[d]) for d in paths if days is None or d in days
        }

    def days_in_one_file(self, days: Collection[str]) -> set[str]:
        """Filter ``days`` to those stored in a single file small enough for one task to read."""
        usage = self.usage(days).items()
        return {
            day
            for day, stat in usage
            if stat.files == 1 and stat.bytes < _TARGET_FILE_BYTES
        }

    def light_days(self, rows: DataFrame) -> Collection[str]:
        """Return the daily partitions in ``rows`` that are small enough for one task to write."""
        return days_within_row_limit(
            count_rows_per_day(rows, self.layout.partition_by), _MAX_LIGHT_DAY_ROWS
        )

    def create(self) -> None:
        """Commit an empty version, creating or truncating the table."""
        number = self._current_number() + 1
        self._publish(Version(number, self._new_folder(number)))

    def replace(
        self, rows: DataFrame, unsplit_days: Collection[str] = (), **notes: int | None
    ) -> None:
        """Overwrite the table with ``rows``, storing ``notes`` as metadata in the same commit.

        Each partition in ``unsplit_days`` is written as a single file.
        """
        number = self._current_number() + 1
        folder = self._write(rows, self._new_folder(number), unsplit_days=unsplit_days)
        self._publish(Version(number, folder, self._list_days(folder), notes))

    def seed(self, rows: DataFrame, **notes: int | None) -> None:
        """Load the initial rows if the table does not exist yet."""
        if not self.exists():
            self.replace(rows, **notes)

    def superseded_folders(self) -> list[str]:
        """List folders from old versions and failed writes that a retention policy may delete."""
        return [f"{self.path}/{name}" for name in self._superseded(0)]

    def remove_superseded(self, keep_versions: int = 0) -> None:
        """Delete superseded folders written by this run, leaving those from other runs.

        Retain ``keep_versions`` versions before the current one for in-flight queries.
        """
        for name in self._superseded(keep_versions):
            self._home.remove_own(name)

    def _superseded(self, keep_versions: int) -> list[str]:
        current = self._current_number()
        retained = [
            self.version(n) for n in range(max(current - keep_versions, 1), current + 1)
        ]
        live_partitions = {
            (day, path) for v in retained for day, path in v.day_folders.items()
        }
        protected = {v.folder for v in retained}
        referenced = {path for _, path in live_partitions}
        protected |= {v.correction_folder for v in retained if v.corrected_days}
        stale_paths = []
        for folder in self._home.names("v[0-9]*"):
            if folder in protected or int(folder[1:].partition("-")[0]) > current:
                continue
            if folder in referenced:
                stale_paths += [
                    _partition_path(*p)
                    for p in self._list_days(folder).items() - live_partitions
                ]
            else:
                stale_paths.append(folder)
        return stale_paths

    def _new_folder(self, number: int) -> str:
        return self._home.new_name(f"v{number}")

    def _current_number(self) -> int:
        """Return the latest version number. List versions once, then only probe for newer ones."""
        number = self._last_seen or len(self._home.names("_version-*.json"))
        while self._home.contains(_version_file(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _day_places(self, version: Version) -> dict[str, set[str]]:
        return {
            day: {_partition_path(day, folder)}
            for day, folder in version.day_folders.items()
        }

    def _list_days(self, folder: str | None) -> dict[str, str]:
        names = self._home.names(f"{folder}/{_DAY_COLUMN}=*") if folder else []
        return {name.partition("=")[2]: folder for name in names}

    def _places(
        self, version: Version, days: Collection[str] | None = None
    ) -> list[str]:
        """Return the data paths for the given days, relative to the table root."""
        in_one_folder = set(version.day_folders.values()) == {version.folder}
        if not self.layout.partition_by or (days is None and in_one_folder):
            folder_exists = version.folder and self._home.contains(version.folder)
            return [version.folder] if folder_exists else []
        day_paths = self._day_places(version)
        return [
            name
            for day in day_paths
            if days is None or day in days
            for name in day_paths[day]
        ]

    def _read(
        self, folders: list[str], schema: StructType | None = None, **options
    ) -> DataFrame:
        schema = schema or self.layout.schema
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.path}/{name}" for name in folders]
        return self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True, **options
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        prefix: str = "part",
        unsplit_days: Collection[str] = (),
        gathered: DataFrame | None = None,
    ) -> str:
        """Append rows to a folder, using ``prefix`` as the file name prefix."""
        layout = self.layout
        digest_exprs = [f"{layout.digest} AS digest"] if layout.digest else []
        select_exprs = [*layout.schema.names, *digest_exprs]
        if layout.partition_by:
            select_exprs.append(f"to_date({layout.partition_by}) AS {_DAY_COLUMN}")
            rows = self._in_ranges(rows.selectExpr(*select_exprs), unsplit_days)
            if gathered is not None:
                rows = rows.union(gathered.selectExpr(*select_exprs))
            rows = rows.sortWithinPartitions(_DAY_COLUMN, *layout.cluster_by)
            writer = rows.write.partitionBy(_DAY_COLUMN)
        else:
            writer = rows.selectExpr(*select_exprs).write
        options = _FILE_OPTIONS | {
            "mapreduce.output.basename": prefix,
            # A unique attempt ID avoids committing files left behind by a killed write.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        writer.options(**options).parquet(f"{self.path}/{folder}", mode="append")
        return folder

    def _in_ranges(self, rows: DataFrame, unsplit_days: Collection[str]) -> DataFrame:
        """Range-partition rows so that a large day's files cover non-overlapping key ranges.

        Days are ordered by hash so that one task does not write all the small historical days.
        Ties on the clustering columns are broken by source partition ID which, unlike a random
        salt, is deterministic across task retries.

        Range partitioning requires an extra pass over the input to sample boundaries. If no day
        needs splitting, days are assigned to tasks round-robin instead.
        """
        if self.layout.inherits_order:
            return rows
        if isinstance(unsplit_days, AllDays):
            num_partitions = min(
                len(unsplit_days),
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            )
            date_literals = ", ".join(map(_date_literal, unsplit_days))
            day_index = F.expr(
                f"int(array_position(array({date_literals}), {_DAY_COLUMN}))"
            )
            return rows.repartitionById(num_partitions, day_index)
        is_unsplit = f"{days_predicate(_DAY_COLUMN, unsplit_days)} AS _whole"
        range_keys = [
            F.expr(f"if(_whole, NULL, {c})")
            for c in (*self.layout.cluster_by, "_origin")
        ]
        return (
            rows.selectExpr("*", "spark_partition_id() AS _origin", is_unsplit)
            .repartitionByRange(F.xxhash64(_DAY_COLUMN), *range_keys)
            .drop("_origin", "_whole")
        )

    def _publish(self, version: Version) -> None:
        self._home.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        logger.info("%s is at version %d", self.path, version.number)


class LogTable(Table):
    """An append-only table. Files are added to the current version's folder until compaction."""

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        folder = self.version().folder
        if folder:
            self._write(rows, folder)
        else:
            self.replace(rows)

    def location(self) -> str:
        """Return a glob of the partition folders, for streams and other plain Parquet readers."""
        version = self.version()
        sealed_paths = [
            _partition_path(*p)
            for p in version.day_folders.items()
            if p[1] != version.folder
        ]
        return f"{self.path}/{{{','.join([_partition_path('*', version.folder), *sealed_paths])}}}"

    def append_and_read(self, rows: DataFrame, days: Collection[str]) -> DataFrame:
        """Append rows, which must fall within ``days``, and read back only the new files."""
        if not self.exists():
            self.create()
        version = self.version()
        prefix = f"part-{uuid.uuid4().hex}"
        self._write(rows, version.folder, prefix)
        return self._read(self._places(version, days), pathGlobFilter=f"{prefix}*")

    def compact(self, target_file_bytes: int = _TARGET_FILE_BYTES) -> set[str]:
        """Compact the partitions fragmented by appends and return their days.

        The new files are committed atomically and the data is unchanged. Streams reading this
        table must be stopped first, and will reprocess the rows of the compacted partitions.
        """
        current, usage = self.version(), self.usage()
        paths = self._day_places(current)
        target_counts = {
            day: -(-stat.bytes // target_file_bytes) for day, stat in usage.items()
        }
        appended = self._list_days(current.folder)
        fragmented = {
            d
            for d in appended
            if len(paths[d]) > 1 or usage[d].files > target_counts[d]
        }
        if fragmented:
            number = current.number + 1
            single_file_days = [day for day in fragmented if target_counts[day] <= 1]
            folder = self._new_folder(number)
            self._write(self.read(fragmented), folder, unsplit_days=single_file_days)
            day_folders = current.day_folders | appended | self._list_days(folder)
            self._publish(Version(number, self._new_folder(number), day_folders))
        self.remove_superseded()
        return fragmented

    def _day_places(self, version: Version) -> dict[str, set[str]]:
        paths = super()._day_places(version)
        for day, folder in self._list_days(version.folder).items():
            paths.setdefault(day, set()).add(_partition_path(day, folder))
        return paths


class SnapshotTable(Table):
    """A mutable table, updated by partition overwrites or merge-on-read corrections."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        super().__init__(spark, path, layout)
        # Committed folders are immutable, so cache their row counts across micro-batches.
        self._row_count = lru_cache(_MAX_CACHED_FOLDERS)(self._home.row_count)

    def read(
        self, days: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given days (default: all) with their corrections applied."""
        version = version or self.version()
        base_df = super().read(days, version)
        corrections = self.corrections(days, version)
        if not corrections:
            return base_df
        key, deletes_df, inserts_df, _ = corrections
        superseded_keys_df = F.broadcast(
            deletes_df.union(inserts_df.select(*deletes_df.columns))
        )
        return self.without(base_df, superseded_keys_df, key).union(inserts_df)

    def rows_in_files(self, days: Collection[str]) -> dict[str, int]:
        """Return each given day's row count from Parquet footers, ignoring corrections."""
        folders = self.version().day_folders
        return {
            day: self._row_count(_partition_path(day, folders[day]))
            for day in days
            if day in folders
        }

    def corrections(
        self, days: Collection[str] | None = None, version: Version | None = None
    ) -> Corrections | None:
        """Return the corrections for the given days (default: all), or None if there are none."""
        version = version or self.version()
        day_counts = {
            d: n for d, n in version.corrected_days.items() if days is None or d in days
        }
        if not day_counts:
            return None
        schema = schemas.struct(self.layout.schema, _withdrawn="boolean")
        key = version.correction_key
        partition_column = self.layout.partition_by

        def read_corrections(kind: str) -> DataFrame:
            kind_folder = f"{version.correction_folder}/kind={kind}"
            # Older tables store deletes and inserts in the same files.
            folder = (
                kind_folder
                if self._home.contains(kind_folder)
                else version.correction_folder
            )
            return self._read([folder], schema).filter(
                days_predicate(partition_column, day_counts)
            )

        deletes_df = (
            read_corrections("withdrawn")
            .filter("_withdrawn")
            .select(key, partition_column)
        )
        inserts_df = (
            read_corrections("added").filter("NOT _withdrawn").drop("_withdrawn")
        )
        return Corrections(key, deletes_df, inserts_df, day_counts)

    def without(self, rows: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
        """Anti-join ``rows`` with ``exclude_df`` on ``key`` and day, using null-safe equality."""
        day = f"to_date({self.layout.partition_by})"
        keys_df = exclude_df.selectExpr(f"{key} AS _key", f"{day} AS _date")
        return rows.join(
            keys_df, F.expr(f"{key} <=> _key AND {day} <=> _date"), "left_anti"
        )

    def replace_days(
        self,
        rows: DataFrame,
        days: Collection[str],
        corrections: Corrections | None = None,
        gathered: DataFrame | None = None,
        unsplit_days: Collection[str] = (),
        **notes: int | None,
    ) -> None:
        """Overwrite the given daily partitions with ``rows``, dropping any that end up empty.

        Other days keep their corrections unless ``corrections`` is given, which replaces them all
        and must be small enough to broadcast its keys. ``gathered`` holds additional rows with
        each day already colocated in one Spark partition, so they are sorted without a shuffle.
        Each partition in ``unsplit_days`` is written as a single file.
        """
        current = self.version()
        number = current.number + 1
        folder = self._new_folder(number) if days else None
        write = partial(self._write, rows, unsplit_days=unsplit_days, gathered=gathered)
        _, new_version = run_concurrently(
            self.spark,
            lambda: folder and write(folder),
            lambda: self._with_corrections(current, days, corrections),
        )
        written = self._list_days(folder)
        if unexpected_days := written.keys() - set(days):
            raise ValueError(
                f"rows lie outside the days to replace: {sorted(unexpected_days)}"
            )
        retained = {
            day: path for day, path in current.day_folders.items() if day not in days
        }
        logger.info(
            "%s: %d days written, %d kept", self.path, len(written), len(retained)
        )
        day_folders = retained | written
        self._publish(
            replace(
                new_version,
                number=number,
                folder=folder,
                day_folders=day_folders,
                notes=notes,
            )
        )

    def annotate(self, **notes: int | None) -> None:
        """Commit a metadata-only version if ``notes`` have changed."""
        current = self.version()
        if notes != current.notes:
            self._publish(replace(current, number=current.number + 1, notes=notes))

    def days_rewritten(self, since: int, until: Version) -> set[str]:
        """Return the days written or dropped between versions ``since`` and ``until``."""
        previous_folders = self.version(since).day_folders
        return {day for day, _ in previous_folders.items() ^ until.day_folders.items()}

    def days_changed(self, since: int, until: Version) -> set[str]:
        """Return the days written, dropped or corrected between ``since`` and ``until``."""
        previous_counts = self.version(since).corrected_days
        corrected_days = {
            day for day, _ in previous_counts.items() ^ until.corrected_days.items()
        }
        return corrected_days | self.days_rewritten(since, until)

    def _with_corrections(
        self,
        current: Version,
        rewritten_days: Collection[str],
        corrections: Corrections | None,
    ) -> Version:
        """Write ``corrections`` if given; otherwise retain those for days not being rewritten."""
        if not corrections:
            retained = {
                d: n
                for d, n in current.corrected_days.items()
                if d not in rewritten_days
            }
            return replace(current, corrected_days=retained)
        columns = self.layout.schema.names
        folder = self._new_folder(current.number + 1)
        day = F.to_date(self.layout.partition_by)
        (
            corrections.withdrawn.to(self.layout.schema)
            .selectExpr(*columns, "true AS _withdrawn")
            .union(corrections.added.selectExpr(*columns, "false"))
            .coalesce(1 + sum(corrections.per_day.values()) // _CORRECTIONS_PER_FILE)
            .selectExpr("*", "if(_withdrawn, 'withdrawn', 'added') AS kind")
            .sortWithinPartitions("kind", day, *self.layout.cluster_by)
            .write.options(**_FILE_OPTIONS)
            .parquet(f"{self.path}/{folder}", partitionBy="kind")
        )
        return replace(
            current,
            corrected_days=corrections.per_day,
            correction_folder=folder,
            correction_key=corrections.key,
        )


def _date_literal(day: str) -> str:
    return "date(NULL)" if day == _NULL_DAY else f"DATE '{day}'"


def _version_file(number: int) -> str:
    return f"_version-{number:010d}.json"


def _partition_path(day: str, folder: str) -> str:
    return f"{folder}/{_DAY_COLUMN}={day}"
