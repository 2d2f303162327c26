"""Parquet tables under one root, with atomic commits through a manifest.

Every write goes to a new folder, `<root>/<table>/<version>-<random>`. It becomes visible when a small
JSON manifest listing each table's folders is committed. As a result, a failed load leaves the
tables unchanged, a multi-table load is atomic, and a job can replace the table that it is
reading. Files are never overwritten or deleted.

A root without a manifest is read as a plain directory of `<table>.parquet` datasets.
Each root supports a single writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import STORED_TABLES, Table
from forecourt.scratch import new_scratch_path
from forecourt.sources.files import FileSystem
from forecourt.sources.views import create_or_replace_view

log = logging.getLogger(__name__)


@dataclass
class _Manifest:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    catalog_prefixes: list[str] = field(default_factory=list)


class Warehouse:
    """A snapshot of the tables under `root` when opened, plus changes made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, str(root))
        self.root = self.files.absolute(str(root))
        latest_path = self.files.last_match(f"{self.root}/_manifests/*.json")
        self._manifest = _Manifest(
            **(json.loads(self.files.read_text(latest_path)) if latest_path else {})
        )
        self._in_transaction = False
        self._viewed_folders: dict[str, list[str]] = {}

    @property
    def last_ids(self) -> dict[str, int]:
        """The recorded high-water mark of the ids assigned in each table."""
        return self._manifest.last_ids

    @property
    def progress(self) -> dict[str, int]:
        """Counters that jobs commit with their data, such as completed steps and stream batch ids."""
        return self._manifest.progress

    def has(self, table: Table) -> bool:
        return table.name in self._manifest.folders or self.files.exists(
            self._plain_path(table)
        )

    def folders(self, table: Table) -> list[str]:
        """Return the table's folders. A partially rewritten folder is listed as its remaining files."""
        return self._manifest.folders.get(table.name, [self._plain_path(table)])

    def all_folders(self) -> list[str]:
        return [
            folder for folders in self._manifest.folders.values() for folder in folders
        ]

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `folders`. Later changes do not affect it."""
        folders = self.folders(table) if folders is None else folders
        if not folders:
            null_columns = (
                f"CAST(NULL AS {f.type}) AS `{f.name}`" for f in table.fields
            )
            return self.spark.range(1).selectExpr(*null_columns).limit(0)
        reader = self.spark.read.schema(table.ddl) if table.fields else self.spark.read
        return reader.parquet(*folders)

    def read_keys(self, table: Table) -> DataFrame:
        """Read each row's id and natural key, plus aliases for keys merged or renamed by a repair."""
        keys = self.read(table).select(*table.aliases.columns)
        return (
            keys.unionByName(self.read(table.aliases))
            if self.has(table.aliases)
            else keys
        )

    def create(self, *tables: Table, like: Warehouse | None = None) -> None:
        """Create any missing tables, either empty or as shallow clones of those in `like`."""
        with self.transaction():
            for table in tables:
                if not self.has(table):
                    self.set_folders(table, like.folders(table) if like else [])
                    if like and table.name in like.last_ids:
                        self.last_ids[table.name] = like.last_ids[table.name]
                    if like and like.has(table.aliases):
                        self.set_folders(table.aliases, like.folders(table.aliases))

    def keep_in_catalog(self, prefix: str) -> None:
        """Register the seven stored tables as catalog views, refreshed after every commit by any job."""
        with self.transaction():
            self.create(*STORED_TABLES)
            if prefix not in self._manifest.catalog_prefixes:
                self._manifest.catalog_prefixes.append(prefix)

    def set_folders(self, table: Table, folders: Sequence[str]) -> None:
        """Point the table at existing Parquet folders."""
        with self.transaction():
            self._manifest.folders[table.name] = list(folders)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating it if needed, and return the new rows read from storage."""
        return self.replace(
            table, df, keep=self.folders(table) if self.has(table) else ()
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        keep: Sequence[str] = (),
        partitions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace the table with the `keep` folders plus `df`, and return the new rows read from storage.

        Declared columns are matched by name and cast to their type. Extra columns are also stored
        and returned, but `read` omits them.

        `partitions` maps each partition column to the value whose partition is added to the
        table, or to `*` for all values.
        """
        if table.fields:
            declared_columns = [
                f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in table.fields
            ]
            extra_columns = [
                f"`{name}`" for name in df.columns if name not in table.columns
            ]
            df = df.selectExpr(*declared_columns, *extra_columns)
        if table.sorted_by:
            df = df.repartitionByRange(table.sorted_by).sortWithinPartitions(
                table.sorted_by
            )

        folder = f"{self.root}/{table.name}/{self._manifest.version + 1:08}-{uuid.uuid4().hex[:12]}"
        # The manifest marks a write as complete, so no _SUCCESS file is needed.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        partition_columns = list(partitions) if partitions else None
        writer.parquet(
            folder, partitionBy=partition_columns, compression=table.compression
        )
        log.info("wrote %s", folder)
        pattern = "/".join(
            f"{name}={value}" for name, value in (partitions or {}).items()
        )
        new_folders = self.files.matches(f"{folder}/{pattern}") if pattern else [folder]
        self.set_folders(table, [*keep, *new_folders])
        return self.spark.read.schema(df.schema).parquet(folder)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back if it raises. Transactions can be nested.

        The catalog is refreshed after the commit. If the job crashes in between, the next job refreshes it.
        """
        if self._in_transaction:
            yield
            return
        previous_manifest = deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            if self._manifest != previous_manifest:
                self._publish()
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False
        self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        is_cataloged = bool(self._manifest.catalog_prefixes)
        # If another job has committed a newer version, do not revert the views to this stale snapshot.
        if not is_cataloged or self.files.exists(
            self._manifest_path(self._manifest.version + 1)
        ):
            return
        for prefix, table in product(self._manifest.catalog_prefixes, STORED_TABLES):
            name = prefix + table.sql_name
            folders = self.folders(table)
            if self._viewed_folders.get(name) != folders:
                create_or_replace_view(
                    self.spark, name, table, folders, f"{self.root}/_catalog"
                )
                self._viewed_folders[name] = folders

    def _publish(self) -> None:
        """Commit the manifest. Raises `FileExistsError` if another job has committed since this snapshot."""
        self._manifest.version += 1
        staging_path = f"{self.root}/_manifests/{uuid.uuid4().hex}.draft"
        self.files.write_text(
            staging_path, json.dumps(asdict(self._manifest), indent=1)
        )
        self.files.rename(staging_path, self._manifest_path(self._manifest.version))
        log.info("published version %d of %s", self._manifest.version, self.root)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:08}.json"

    def _plain_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from a warehouse root or a plain folder."""
    return Warehouse(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same snapshot."""
    source = Warehouse(spark, data_dir)
    return [source.read(table) for table in tables]


def open_working_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: Table
) -> Warehouse:
    """Open a job's target warehouse at `output_dir`, or a new one in scratch space.

    Any missing `tables` are shallow-cloned from `data_dir`. No data is copied, and `data_dir`
    is not modified unless it is also `output_dir`.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.create(*tables, like=Warehouse(spark, data_dir))
    return warehouse
