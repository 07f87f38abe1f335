"""Read and write directories of Parquet tables, each stored as ``<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from epilake.session import map_concurrently
from epilake.storage import files

PANELS = ("cases_dataset", "tests_dataset", "hospital_dataset", "vaccination_dataset")
SOURCE_TABLES = (*PANELS, "country_dataset")

_SUFFIX = ".parquet"


class TableSource(Protocol):
    """Interface for reading tables by name from a source such as a directory or a warehouse layer."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""


@dataclass(frozen=True)
class TableFolder:
    """A directory of Parquet tables, such as a bronze export or the staging area."""

    spark: SparkSession
    location: str

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.location}/{table}{_SUFFIX}"

    def names(self) -> list[str]:
        """List the table names in the directory, in sorted order."""
        entries = files.list_names(self.spark, self.location)
        return [
            entry.removesuffix(_SUFFIX)
            for entry in entries
            if entry.endswith(_SUFFIX) and entry[0] != "."
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self.spark.read.parquet(self.path(table))

    def read_many(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read multiple tables by name, fetching their Parquet footers concurrently."""
        return dict(zip(tables, map_concurrently(self.spark, self.read, tables)))

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(table), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(table))
