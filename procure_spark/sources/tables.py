"""Parquet tables and journals whose writes are safe to interrupt and retry.

All data is written to a staging folder and committed by renaming it into place. Committed data
is never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from procure_spark.session import create_local_dataframe, unique_name
from procure_spark.sources.catalog import CatalogEntry, Partition, parse_partition_path
from procure_spark.sources.files import NO_SUCCESS_MARKER, FileStore

MANY_FILES = 16
SMALL_FILE_BYTES = 8 << 20

# Manifest of the partition folders that a generation inherits from earlier generations.
_KEPT_PARTITIONS = "_kept_partitions"


def write_once(
    files: FileStore,
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    keep_empty: bool = False,
    notes: Mapping[str, str] | None = None,
    accept: Callable[[DataFrame], bool] | None = None,
    clustered: bool = False,
) -> int:
    """Atomically write ``df`` as a Parquet folder; return the number of rows written.

    If the folder exists, an earlier attempt succeeded and this is a no-op. ``notes`` maps names
    to the text of small sidecar files committed with the data. ``accept`` validates the staged
    data, and nothing is committed if it returns False. ``clustered`` skips the shuffle for data
    that is already balanced across tasks, each holding only a few table partitions.
    """
    if files.exists(folder):
        return 0
    if partition_by and not clustered:
        # Rebalance to limit files per partition while still splitting large ones across tasks.
        df = df.hint("rebalance", *partition_by)
    observation = Observation()
    with files.staging() as staging_path:
        writer = df.observe(observation, count("*").alias("rows")).write
        writer.options(**NO_SUCCESS_MARKER).partitionBy(*partition_by).parquet(
            staging_path
        )
        row_count = observation.get["rows"]
        if accept and not accept(
            df.sparkSession.read.schema(df.schema).parquet(staging_path)
        ):
            return 0
        for name, text in (notes or {}).items():
            files.write_text(f"{staging_path}/{name}", text)
        if row_count or keep_empty:
            files.move(staging_path, folder)
    return row_count


@dataclass(frozen=True)
class Journal:
    """An append-only set of rows, stored as one Parquet folder per entry."""

    spark: SparkSession
    files: FileStore
    folder: str
    schema: str | StructType

    def append(self, df: DataFrame, entry: str | None = None) -> int:
        """Append ``df`` as an entry. No-op if it is empty or the entry already exists."""
        return write_once(
            self.files, df, f"{self.folder}/{entry or unique_name('entry')}"
        )

    def append_row(self, *values: object) -> None:
        self.append(create_local_dataframe(self.spark, [values], self.schema))

    def read(self) -> DataFrame:
        if not self.files.exists(self.folder):
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class LakeTable:
    """A Parquet table whose catalog entry is kept up to date as part of each write.

    The files are the source of truth: the highest-numbered generation folder, ``root/vN``, is
    current. A catalog that is new, or stale after an interrupted write, is synced on next use.
    """

    files: FileStore
    root: str
    entry: CatalogEntry

    @property
    def name(self) -> str:
        return self.entry.name

    def generation(self) -> int | None:
        """Return the current generation number, or None before the first write."""
        folders = self.files.glob(f"{self.root}/v[0-9]*")
        return max(
            (int(folder.rpartition("/v")[2]) for folder in folders), default=None
        )

    def partitions(self) -> dict[Partition, str]:
        """Return the current partition locations. All others under ``root/vN`` are superseded."""
        generation = self.generation()
        return {} if generation is None else self._partitions(self._folder(generation))

    def read(self, if_absent: str | StructType | None = None) -> DataFrame:
        """Read the table. Before the first write, return no rows with the schema ``if_absent``."""
        if self._attach() is not None:
            return self.entry.read()
        if if_absent is None:
            raise FileNotFoundError(
                f"table {self.name} has not been written to {self.root}"
            )
        return create_local_dataframe(self.entry.spark, [], if_absent)

    def create_if_absent(self, schema: StructType) -> None:
        """Ensure the table is in the catalog, creating it empty if nothing has been written."""
        if self._attach() is None:
            folder = self._folder(self.generation() or 0)
            self.files.make_folder(folder)
            self._register(folder, schema)

    def fragmented(self, candidates: Collection[Partition]) -> set[Partition]:
        """Return the candidate partitions with many files and a small average file size.

        A large partition qualifies only after many small appends, so the amortized cost of
        compaction per append is bounded.
        """
        usage = {
            p: self.files.usage(path)
            for p, path in self.partitions().items()
            if p in candidates
        }
        return {
            p
            for p, (n, size) in usage.items()
            if n > MANY_FILES and size < n * SMALL_FILE_BYTES
        }

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        accept: Callable[[DataFrame], bool] | None = None,
    ) -> int:
        """Append ``df``, adding any new columns and partitions; return the number of rows written.

        Each load is staged under its id and then moved into the table. Retrying a ``load_id``
        completes that move without duplicating rows. Nothing is committed if ``df`` is empty or
        ``accept`` rejects it.
        """
        load_path = f"{self.root}/loads/{load_id or unique_name('load')}"
        row_count = write_once(
            self.files, df, load_path, self.entry.partition_by, accept=accept
        )
        if not self.files.exists(load_path):
            return 0

        generation = self.generation()
        folder = self._folder(generation or 0)
        # Create the target first so the load folder remains as a marker that the load was written.
        self.files.make_folder(folder)
        staged = self._partitions(load_path)
        partitions = {
            key: folder + path.removeprefix(load_path) for key, path in staged.items()
        }
        partitions |= self._partitions(folder)
        self.files.merge_folders(
            {path: partitions[key] for key, path in staged.items()}
        )

        if generation is None:
            self._register(folder, df.schema)
        else:
            self._attach()
            self.entry.extend(df.schema, partitions)
        return row_count

    def replace(
        self,
        df: DataFrame,
        generation: int | None = None,
        only: Collection[Partition] | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the table's next generation and return the updated table.

        ``df`` may be derived from the table itself, and the files of earlier generations stay
        readable. Passing an already written ``generation`` is a no-op. If ``only`` is given,
        ``df`` replaces just those partitions and all others are retained. See ``write_once``
        for ``clustered``.
        """
        current = self.generation()
        if generation is None:
            generation = 0 if current is None else current + 1
        elif current is not None and generation <= current:
            return self.read(df.schema)

        sidecars = {}
        if only is not None:
            retained = (
                path for key, path in self.partitions().items() if key not in only
            )
            sidecars[_KEPT_PARTITIONS] = "\n".join(
                p.removeprefix(self.root) for p in retained
            )
        folder = self._folder(generation)
        write_once(
            self.files,
            df,
            folder,
            self.entry.partition_by,
            keep_empty=True,
            notes=sidecars,
            clustered=clustered,
        )
        self._register(folder, df.schema)
        return self.entry.read()

    def _folder(self, generation: int) -> str:
        return f"{self.root}/v{generation}"

    def _partitions(self, folder: str) -> dict[Partition, str]:
        """Return the partition locations of a generation or load; just one if unpartitioned."""
        columns = self.entry.partition_by
        if not columns:
            return {(): folder}
        paths = self.files.glob(
            "/".join([folder, *[f"{column}=*" for column in columns]])
        )
        manifest_path = f"{folder}/{_KEPT_PARTITIONS}"
        if self.files.exists(manifest_path):
            paths += [
                self.root + line
                for line in self.files.read_text(manifest_path).splitlines()
            ]
        return {
            parse_partition_path("/".join(path.split("/")[-len(columns) :])): path
            for path in paths
        }

    def _attach(self) -> str | None:
        """Sync the catalog and return the current folder; None without a generation or schema."""
        generation = self.generation()
        if generation is None:
            return None
        folder = self._folder(generation)
        if self.entry.folder() != folder:
            paths = self._partitions(folder).values()
            if not paths:
                return None
            self._register(
                folder, self.entry.spark.read.parquet(*paths, mergeSchema=True).schema
            )
        return folder

    def _register(self, folder: str, schema: StructType) -> None:
        registered_folder = self.entry.folder()
        if registered_folder is not None and not registered_folder.startswith(
            f"{self.root}/"
        ):
            raise RuntimeError(
                f"{self.entry.qualified_name} exists, but not under {self.root}"
            )
        self.entry.create_database(self.root.rpartition("/")[0])
        self.entry.register(folder, schema, self._partitions(folder))
