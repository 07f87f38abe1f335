"""Warehouse layers: catalog schemas of Parquet tables and the views over them."""

import logging
import re
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.sources.tables import TableFolder
from epilake.storage import files
from epilake.storage.scratch import scratch_path, unique_name

logger = logging.getLogger(__name__)

_IDENTIFIER = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")

# Writes alternate between these two table subfolders. The two commit markers use the same names and also alternate.
_SNAPSHOT_FOLDERS = ("blue", "green")

# Marker files record the layer's latest rebuild, each committed snapshot, and a table's partitions at its last update.
_REBUILD_MARKER = "_rebuild.json"
_COMMIT_MARKER = "_finished_{folder}.json"
_UPDATE_MARKER = "_update.json"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing, partially written or older than its layer's latest rebuild."""


def is_identifier(name: str) -> bool:
    """Return whether a name is safe to use as both a catalog identifier and a folder name."""
    return _IDENTIFIER.fullmatch(name) is not None


def _validate_identifier(name: str) -> str:
    if not is_identifier(name):
        raise ValueError(f"Not usable as the name of a layer or table: {name!r}")
    return name.lower()


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class _Snapshot:
    """Metadata for a committed table snapshot. The snapshot with the higher ``version`` is the current one."""

    id: str
    version: int
    folder: str
    columns: str
    partition_by: str | None
    rebuild: str | None
    layout: dict | None = None


@dataclass(frozen=True)
class Layer:
    """The catalog schema ``name``, whose tables are folders under ``location``.

    Tables use blue/green writes: the catalog switches to the new subfolder only after the write completes.
    Readers see the previous snapshot during a write, and a failed write leaves the table unchanged.
    """

    spark: SparkSession
    name: str
    location: str

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified name of a table or view in this layer."""
        return f"`{_validate_identifier(self.name)}`.`{_validate_identifier(table)}`"

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.location}/{_validate_identifier(table)}"

    def create(self) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{_validate_identifier(self.name)}` LOCATION {_quote_literal(self.location)}"
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: dict | None = None,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table. ``df`` may read from the same table."""
        current = self._live_copy(table)
        version = current.version + 1 if current else 0
        snapshot = _Snapshot(
            id=unique_name("copy"),
            version=version,
            folder=next(
                folder
                for folder in _SNAPSHOT_FOLDERS
                if not current or folder != current.folder
            ),
            columns=df.schema.toNullable().toDDL(),
            partition_by=partition_by,
            rebuild=self._latest_rebuild(),
            layout=layout,
        )
        self._overwrite(table, snapshot, df, "STATIC")
        self._make_live(table, snapshot)
        logger.info("Replaced %s.%s by its version %d", self.name, table, version)
        return self.spark.table(self.qualified(table))

    def layout(self, table: str) -> dict | None:
        """Return the partition layout metadata stored with a table, if any."""
        snapshot = self._live_copy(table)
        return snapshot and snapshot.layout

    def widen(self, table: str, schema: StructType) -> None:
        """Add missing columns from ``schema`` without rewriting data files. They are null in existing rows."""
        snapshot = self._live_copy(table)
        existing_schema = StructType.fromDDL(snapshot.columns)
        if new_fields := [
            field
            for field in schema.toNullable()
            if field.name not in existing_schema.names
        ]:
            ddl = StructType([*existing_schema, *new_fields]).toDDL()
            self._make_live(
                table,
                replace(
                    snapshot,
                    id=unique_name("copy"),
                    version=snapshot.version + 1,
                    columns=ddl,
                ),
            )

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, after all of them have been computed.

        Spark swaps the partitions one at a time. Existing partition names are recorded first, so a partition lost
        to a crash mid-swap makes reads fail instead of silently returning incomplete data.
        """
        name = self.registered(table)
        snapshot = self._live_copy(table)
        marker = {"copy": snapshot.id, "partitions": self._partitions(table, snapshot)}
        files.write_json(self.spark, f"{self.path(table)}/{_UPDATE_MARKER}", marker)
        self._overwrite(table, snapshot, df, "DYNAMIC")
        self.spark.catalog.recoverPartitions(name)
        logger.info("Updated partitions of %s.%s", self.name, table)

    def publish(self, view: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view and return it as a DataFrame."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.spark.table(self.qualified(view))

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.registered(table))

    def registered(self, table: str) -> str:
        """Return the qualified name of a table or view, first registering the table's current snapshot.

        This lets a session without a persistent catalog see tables written or replaced by other applications.
        """
        name = self.qualified(table)
        snapshot = self._live_copy(table)
        if snapshot is not None:
            self._require_all_partitions(table, snapshot)
            self._register(table, snapshot)
        elif not self.spark.catalog.tableExists(name):
            raise IncompleteTableError(
                f"There is no finished table {table} in {self.location}"
            )
        return name

    def holds(self, table: str) -> bool:
        """Return whether the table or view exists."""
        return (
            self.spark.catalog.tableExists(self.qualified(table))
            or self._live_copy(table) is not None
        )

    def begin_rebuild(self) -> None:
        """Mark every table as stale until it is replaced."""
        self.create()
        files.write_json(
            self.spark, f"{self.location}/{_REBUILD_MARKER}", unique_name("rebuild")
        )

    def is_current(self, table: str) -> bool:
        """Return whether the table has been fully written since the latest rebuild began."""
        snapshot = self._live_copy(table)
        return snapshot is not None and snapshot.rebuild == self._latest_rebuild()

    def _overwrite(
        self, table: str, snapshot: _Snapshot, df: DataFrame, overwrite_mode: str
    ) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        if snapshot.layout is not None:
            # Dictionary encoding does not pay off for high-cardinality measures in small, frequently rewritten files.
            measure_columns = (
                name for name, dtype in df.dtypes if dtype in ("bigint", "double")
            )
            writer = writer.options(
                **{
                    f"parquet.enable.dictionary#{name}": False
                    for name in measure_columns
                }
            )
        writer.parquet(
            f"{self.path(table)}/{snapshot.folder}",
            mode="overwrite",
            partitionBy=snapshot.partition_by,
        )

    def _make_live(self, table: str, snapshot: _Snapshot) -> None:
        files.write_json(
            self.spark,
            self._finished_note(table, _SNAPSHOT_FOLDERS[snapshot.version % 2]),
            asdict(snapshot),
        )
        self._register(table, snapshot)

    def _register(self, table: str, snapshot: _Snapshot) -> None:
        """Register a snapshot in the catalog, unless the table comment shows it is already registered."""
        name = self.qualified(table)
        catalog = self.spark.catalog
        comment = f"Version {snapshot.version} ({snapshot.id}) of {self.path(table)}"
        if catalog.tableExists(name):
            catalog_table = catalog.getTable(name)
            if catalog_table.description == comment:
                return
            # Dropping an external table only removes its metadata; dropping a managed table would delete its files.
            if catalog_table.tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by a table or view that this layer did not make"
                )
            self.spark.sql(f"DROP TABLE {name}")

        self.create()
        partition_clause = (
            f"PARTITIONED BY (`{snapshot.partition_by}`)"
            if snapshot.partition_by
            else ""
        )
        location = files.qualify_path(
            self.spark, f"{self.path(table)}/{snapshot.folder}"
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({snapshot.columns}) USING parquet {partition_clause}"
            f" LOCATION {_quote_literal(location)} COMMENT {_quote_literal(comment)}"
        )
        if snapshot.partition_by:
            catalog.recoverPartitions(name)

    def _partitions(self, table: str, snapshot: _Snapshot) -> list[str]:
        names = files.list_names(self.spark, f"{self.path(table)}/{snapshot.folder}")
        return [name for name in names if name.startswith(f"{snapshot.partition_by}=")]

    def _require_all_partitions(self, table: str, snapshot: _Snapshot) -> None:
        marker = snapshot.partition_by and files.read_json(
            self.spark, f"{self.path(table)}/{_UPDATE_MARKER}"
        )
        if not marker or marker["copy"] != snapshot.id:
            return
        if missing := sorted(
            set(marker["partitions"]) - set(self._partitions(table, snapshot))
        ):
            raise IncompleteTableError(
                f"An update of {table} was cut short and lost {', '.join(missing)}; rebuild it"
            )

    def _latest_rebuild(self) -> str | None:
        return files.read_json(self.spark, f"{self.location}/{_REBUILD_MARKER}")

    def _finished_note(self, table: str, folder: str) -> str:
        return f"{self.path(table)}/{_COMMIT_MARKER.format(folder=folder)}"

    def _live_copy(self, table: str) -> _Snapshot | None:
        markers = (
            files.read_json(self.spark, self._finished_note(table, folder))
            for folder in _SNAPSHOT_FOLDERS
        )
        return max(
            (_Snapshot(**marker) for marker in markers if marker),
            key=lambda s: s.version,
            default=None,
        )


@dataclass(frozen=True)
class Warehouse:
    """The staging folder and the bronze, silver and gold layers populated by a refresh."""

    staging: TableFolder
    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
    ) -> "Warehouse":
        """Return a warehouse under ``root``. Warehouses that share a catalog must use distinct layer names."""
        root = files.qualify_path(spark, root)
        layers = (
            Layer(spark, name, f"{root}/{name}") for name in (bronze, silver, gold)
        )
        return cls(TableFolder(spark, f"{root}/staging"), *layers)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new warehouse in scratch space."""
        return cls.at(
            spark,
            scratch_path(spark, "warehouse"),
            *map(unique_name, ("bronze", "silver", "gold")),
        )
