"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory under ``_data``. A numbered manifest under ``_versions`` lists
the writes and partitions that make up the table, and writing the manifest commits the change.
Until then readers see the previous version, even if the writer fails partway. The table is
registered in the catalog as a view over the same directories, replaced in a single statement.

Files are never deleted, so in-flight readers can finish; see ``obsolete_folders``.
Concurrent writers are not supported.
"""

import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.schema import RefusedInputError
from tradeloom.sources.filesystem import Location
from tradeloom.sources.tables import TableLayout

_WRITE_ID = "write_id"
_UNPARTITIONED = ""


@dataclass(frozen=True)
class TableWrite:
    """A staged or committed write in the table's data directory."""

    write_id: str
    partitions: list[str]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 is the empty table before its first commit.

    Attributes:
        writes: Maps each write ID to its active values of the first partition column.
        steps: Merge steps already applied, as inclusive ``[first, last]`` ranges.
        notes: Job metadata committed with the data, such as watermarks.
    """

    version: int = 0
    columns: str = ""
    partition_by: list[str] = field(default_factory=list)
    writes: dict[str, list[str]] = field(default_factory=dict)
    steps: list[list[int]] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def parts(self) -> set[tuple[str, str]]:
        """Return the (write ID, partition value) pairs in this version."""
        return {
            (write_id, value)
            for write_id, values in self.writes.items()
            for value in values
        }


@dataclass(frozen=True)
class VersionedTable(TableLayout):
    """A table with atomic commits, kept registered in the catalog if ``name`` is set."""

    name: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str, name: str | None = None) -> Self:
        """Open the existing table at ``path`` using its stored schema."""
        manifest = cls(spark, path, StructType()).manifest()
        if not manifest.version:
            raise RefusedInputError(f"There is no table at {path}")
        return cls.declare(
            spark, path, manifest.columns, *manifest.partition_by, name=name
        )

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for ``version``, defaulting to the latest."""
        version = self._latest_version() if version is None else version
        return (
            Manifest(**self._manifest_file(version).read_json())
            if version
            else Manifest()
        )

    def notes(self) -> dict:
        """Return the job metadata. Entries persist until updated or the table is overwritten."""
        return self.manifest().notes

    def partitions(self) -> list[str]:
        """Return the values of the first partition column that have data."""
        return sorted({value for _, value in self.manifest().parts()})

    def folders(self, values: Collection | None = None) -> list[str]:
        """List the active data directories, optionally filtered on the first partition column."""
        parts = self.manifest().parts()
        if values is not None:
            requested = set(map(str, values))
            parts = {
                (write_id, value) for write_id, value in parts if value in requested
            }
        return self._folders_of(parts)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete once no job uses them."""
        writes = [
            self._written(name.removeprefix(f"{_WRITE_ID}="))
            for name in self._data.names()
        ]
        stored_parts = {
            (write.write_id, value) for write in writes for value in write.partitions
        }
        return self._folders_of(stored_parts - self.manifest().parts())

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._load(self.folders(), self._data.path)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given top-level partitions without listing files in the others."""
        return self._load(self.folders(values), self._data.path)

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were committed after ``version``."""
        new_parts = self.manifest().parts() - self.manifest(version).parts()
        return self._load(self._folders_of(new_parts), self._data.path)

    def read_staged(self, write: TableWrite) -> DataFrame:
        """Read a staged write so it can be validated before publishing."""
        parts = {(write.write_id, value) for value in write.partitions}
        return self._load(self._folders_of(parts), self._data.path)

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the table with ``df``, regardless of its previous schema."""
        self.publish_alone(self.stage(df), notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df`` to the table."""
        self.publish(self.stage(df), notes=notes)

    def replace_partitions(
        self, df: DataFrame, covering: Collection = (), notes: Mapping | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``covering``."""
        write = self.stage(df)
        self.publish(write, [*write.partitions, *covering], notes)

    def merge(
        self,
        step: int,
        partitions: Collection,
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping | None = None,
    ) -> None:
        """Rewrite the given partitions with ``transform``, unless ``step`` is already applied."""
        if not self.has_merged(step):
            write = self.stage(transform(self.read_partitions(partitions)))
            self.publish(write, partitions, notes, step)

    def has_merged(self, step: int) -> bool:
        """Return whether ``step`` is committed, and refresh the catalog view if it is."""
        manifest = self.manifest()
        if is_merged := any(first <= step <= last for first, last in manifest.steps):
            self._register(manifest)
        return is_merged

    def last_step(self) -> int:
        """Return the highest committed merge step, or 0 if there is none."""
        return max((last for _, last in self.manifest().steps), default=0)

    def stage(self, df: DataFrame, rebalance: bool = True) -> TableWrite:
        """Validate ``df`` against the table schema and write it without committing."""
        dtypes = dict(df.dtypes)
        if invalid_cols := [
            c.name
            for c in self.schema
            if dtypes.get(c.name) != c.dataType.simpleString()
        ]:
            raise RefusedInputError(
                f"Rows for {self.path} lack or mistype the columns {invalid_cols}"
            )
        if unexpected_entries := [
            name for name in self._location.names() if name[0] not in "_."
        ]:
            raise FileExistsError(
                f"Will not keep a table in {self.path}, beside {unexpected_entries[0]}"
            )
        self._refuse_foreign_name()
        write_id = f"w{uuid.uuid4().hex[:16]}"
        self._writer(df, rebalance).parquet(self._folder(write_id))
        return self._written(write_id)

    def publish(
        self,
        write: TableWrite,
        replacing: Collection = (),
        notes: Mapping | None = None,
        step: int | None = None,
    ) -> None:
        """Commit a staged write, superseding existing data in the ``replacing`` partitions."""
        current = self.manifest()
        if current.version and current.columns != self._columns():
            raise RefusedInputError(
                f"The table at {self.path} has the columns {current.columns}"
            )
        replaced = set(map(str, replacing))
        retained = {
            write_id: sorted(set(values) - replaced)
            for write_id, values in current.writes.items()
        }
        steps = current.steps if step is None else _with_step(current.steps, step)
        self._commit(
            current.version + 1,
            retained,
            write,
            steps,
            {**current.notes, **(notes or {})},
        )

    def publish_alone(self, write: TableWrite, notes: Mapping | None = None) -> None:
        """Commit a staged write as a full overwrite, discarding previous steps and notes."""
        self._commit(self._latest_version() + 1, {}, write, [], dict(notes or {}))

    def _commit(
        self, version: int, retained: dict, write: TableWrite, steps: list, notes: dict
    ) -> None:
        writes = {**retained, write.write_id: write.partitions}
        writes = {write_id: values for write_id, values in writes.items() if values}
        manifest = Manifest(
            version, self._columns(), list(self.partition_by), writes, steps, notes
        )
        self._manifest_file(version).write_json(asdict(manifest))
        self._register(manifest)

    def _latest_version(self) -> int:
        """Binary search for the latest version; versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version}.json")

    @property
    def _data(self) -> Location:
        return Location(self.spark, f"{self.path}/_data")

    def _columns(self) -> str:
        return ", ".join(
            f"`{col.name}` {col.dataType.simpleString()}" for col in self.schema
        )

    def _folder(self, write_id: str, value: str = _UNPARTITIONED) -> str:
        partition = f"/{self.partition_by[0]}={value}" if value else ""
        return f"{self.path}/_data/{_WRITE_ID}={write_id}{partition}"

    def _folders_of(self, parts: set[tuple[str, str]]) -> list[str]:
        return [self._folder(*part) for part in sorted(parts)]

    def _written(self, write_id: str) -> TableWrite:
        if not self.partition_by:
            return TableWrite(write_id, [_UNPARTITIONED])
        return TableWrite(
            write_id, self._partitions_in(Location(self.spark, self._folder(write_id)))
        )

    def _refuse_foreign_name(self) -> None:
        catalog = self.spark.catalog
        table_exists = self.name is not None and catalog.tableExists(self.name)
        if table_exists and catalog.getTable(self.name).tableType != "VIEW":
            raise ValueError(f"{self.name} is taken by something other than a view")

    def _register(self, manifest: Manifest) -> None:
        """Create a view selecting the manifest's partitions from an external table of all writes.

        The external table's name includes a hash of the path and schema, so the previous view
        stays valid if either changes.
        """
        if self.name is None:
            return
        location = self._data.absolute()
        view = ".".join(f"`{part.replace('`', '``')}`" for part in self.name.split("."))
        external_table = f"{view[:-1]}_files_{zlib.crc32((location + manifest.columns).encode()):08x}`"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({manifest.columns}, {_WRITE_ID} string)"
            f" USING parquet PARTITIONED BY ({', '.join([_WRITE_ID, *manifest.partition_by])})"
            " LOCATION :location",
            args={"location": location},
        )
        self.spark.catalog.recoverPartitions(external_table)
        conditions = [
            f"{_WRITE_ID} = '{write_id}'"
            + "".join(
                f" AND {col} IN ({repr(values)[1:-1]})" for col in self.partition_by[:1]
            )
            for write_id, values in manifest.writes.items()
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT `{'`, `'.join(self.schema.names)}`"
            f" FROM {external_table} WHERE {' OR '.join(conditions) or 'false'}"
        )


def _with_step(steps: list[list[int]], step: int) -> list[list[int]]:
    merged_ranges: list[list[int]] = []
    for first, last in sorted([*steps, [step, step]]):
        if merged_ranges and first == merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = last
        else:
            merged_ranges.append([first, last])
    return merged_ranges
