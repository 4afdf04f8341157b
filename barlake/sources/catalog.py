"""External catalog tables over partitioned folders, exposing the lake to SQL users."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.sources.files import StoragePath
from barlake.sources.lake import PARTITION_COLUMN


class RefreshFailed(RuntimeError):
    """Raised when the catalog cannot refresh a table's partitions."""


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table partitioned by ``ingestion_date``."""

    spark: SparkSession
    database: str
    name: str

    @property
    def identifier(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def create(self, folder: StoragePath, schema: StructType) -> None:
        """Create the external table at ``folder`` without registering any partitions."""
        folder.make_folder()
        columns = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE {self.identifier} ({columns}) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_quote_literal(folder.qualified)}"
        )

    def add_partitions(self, days: Sequence[date]) -> None:
        """Register partitions for the given days without listing the folder."""
        if days:
            partitions = " ".join(
                f"PARTITION ({PARTITION_COLUMN} = '{day}')" for day in days
            )
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {partitions}"
            )

    def refresh(self) -> None:
        """Discover and register all partition folders. Data files are not modified."""
        try:
            self.spark.sql(f"MSCK REPAIR TABLE {self.identifier}")
        except (PySparkException, Py4JJavaError) as error:
            raise RefreshFailed(
                f"could not refresh {self.identifier}: {error}"
            ) from error

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def check_location(self, folder: StoragePath) -> None:
        """Raise if the table's location is not ``folder``, as queries would read the wrong data."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.identifier}").collect()
        location = unquote({name: value for name, value, _ in details}["Location"])
        if StoragePath(self.spark, location).qualified != folder.qualified:
            raise RefreshFailed(
                f"{self.identifier} lies over {location}, not over {folder}"
            )


def create_database(database: str, folder: StoragePath) -> None:
    """Create a database located at ``folder`` if it does not exist."""
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} "
        f"LOCATION {_quote_literal(folder.qualified)}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
