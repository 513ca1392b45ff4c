"""Read and write tables in one Spark catalog database, backed by a Hive metastore or the in-memory catalog."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.folders import Folder, OwnedVersions
from tillwise.sources.schemas import InputError
from tillwise.sources.stores import Store


class CatalogStore(Store):
    """A store backed by a catalog database, created on first write at `location` or in the warehouse directory."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        super().__init__(spark)
        self.database = database
        self._location = location

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if not self.exists(name):
            raise InputError(
                f"{name}: no such table in catalog database {self.database}"
            )
        return self.spark.table(self._qualified(name))

    def publish_partitioned(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> None:
        """Overwrite the table with `rows`, partitioned by `partition_col`."""
        self.create_database()
        # Without rebalancing, every task would write a small file to each partition it has rows for.
        rows.hint("rebalance", partition_col).write.saveAsTable(
            self._qualified(name), "parquet", "overwrite", partition_col
        )

    def replace_partition(
        self, name: str, rows: DataFrame, partition_col: str, value: str
    ) -> None:
        """Overwrite one partition with the matching `rows`, leaving other partitions unchanged."""
        if not re.fullmatch(r"[\w-]+", value):
            raise ValueError(f"{value!r} is no partition value")
        data_cols = [
            column for column in self.read(name).columns if column != partition_col
        ]
        partition = (
            f"{self._qualified(name)} PARTITION ({_quoted(partition_col)} = '{value}')"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {partition} SELECT * FROM {{rows}}",
            rows=rows.filter(F.col(partition_col) == value)
            .select(data_cols)
            .hint("rebalance"),
        )

    def create_database(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {_quoted(self.database)}"
        self.spark.sql(
            statement
            + (
                f" LOCATION {_quote_sql_literal(self._location)}"
                if self._location
                else ""
            )
        )

    def _write(self, name: str, rows: DataFrame, keep_old: bool) -> None:
        """Append if `keep_old`; otherwise write the new files first and then point the catalog at them.

        Of the versions written by this run, only the new and previous ones are retained.
        """
        table = self._qualified(name)
        if keep_old:
            rows.select(self.read(name).columns).write.insertInto(table)
            return
        self.create_database()
        database_dir = Folder(
            self.spark,
            self.spark.catalog.getDatabase(_quoted(self.database)).locationUri,
        )
        versions = OwnedVersions(database_dir / name)
        previous_version = self._folder_name(name)
        path = (new_version := versions.add(database_dir.fresh(name))).path
        rows.write.parquet(path)
        if self._can_repoint(name, rows.schema):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_sql_literal(path)}"
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(
                f"CREATE TABLE {table} USING parquet LOCATION {_quote_sql_literal(path)} TBLPROPERTIES (tillwise = true)"
            )
        versions.keep_only({previous_version, new_version.name})

    def _folder_name(self, name: str) -> str | None:
        """Return the last path segment of the table's location, or None if the table does not exist."""
        if not self.exists(name):
            return None
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(name)}"
        ).collect()
        return next(
            (
                value.rsplit("/", 1)[-1]
                for key, value, _ in reversed(metadata)
                if key == "Location"
            ),
            None,
        )

    def _can_repoint(self, name: str, schema: StructType) -> bool:
        """Return whether the table was created by this store and has the same schema."""
        if (
            not self.exists(name)
            or self.read(name).schema.simpleString() != schema.simpleString()
        ):
            return False
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}")
        return not properties.filter("key = 'tillwise'").isEmpty()

    def _qualified(self, name: str) -> str:
        return f"{_quoted(self.database)}.{_quoted(name)}"


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
