"""JDBC-backed store for tables in a relational database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillwise.plans.stages import materialize_with_metrics
from tillwise.sources.schemas import InputError
from tillwise.sources.stores import Store

# A range with no more rows than this is not worth splitting over two connections.
_ROWS_PER_CONNECTION = 1000
_MAX_STAGING_ATTEMPTS = 3

# Databases that auto-commit DDL but can rename several tables in one atomic statement.
_ATOMIC_RENAME_DATABASES = ("MySQL", "MariaDB")

# java.sql.Types codes for each column kind. VARCHAR columns up to _SHORT_TEXT_CHARS long count as short text.
_JDBC_TYPE_CODES = {
    "bigint": (-5,),
    "int": (4,),
    "double": (6, 8),
    "date": (91,),
    "long_text": (12, -9, -1, -16, 2005, 2011),
}
_VARCHAR_TYPE_CODES = (12, -9)
_SHORT_TEXT_CHARS = 64


class ColumnMetadata(NamedTuple):
    """Column metadata reported by the JDBC driver."""

    name: str
    type_code: int
    type_name: str
    precision: int
    scale: int

    @property
    def kind(self) -> str:
        """The dialect-independent type name, falling back to the database's native name."""
        if (
            self.type_code in _VARCHAR_TYPE_CODES
            and self.precision <= _SHORT_TEXT_CHARS
        ):
            return "short_text"
        return next(
            (
                kind
                for kind, codes in _JDBC_TYPE_CODES.items()
                if self.type_code in codes
            ),
            self.type_name.lower(),
        )


class DatabaseStore(Store):
    """A JDBC store that uses at most `connections` concurrent connections.

    `options` are passed through to Spark's JDBC source. Reads of tables with an integer `shop_id` are
    range-partitioned on it. Executors write to a staging table, and a single transaction then copies the rows to
    the target, which preserves its definition and grants and hides partial writes from readers. If the target
    is new or its schema changes, the staging table is renamed to replace it.

    `column_types` holds per-table overrides of the dialect's default types, such as {"day": "VARCHAR(16)"}.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str | None = None,
        password: str | None = None,
        connections: int = 8,
        **options: str,
    ):
        super().__init__(spark)
        self.url = url
        self.column_types: dict[str, dict[str, str]] = {}
        self._connections = connections
        credentials = {"user": user, "password": password}
        self._options = {
            key: value for key, value in credentials.items() if value is not None
        } | options

    @classmethod
    def in_process(cls, spark: SparkSession) -> DatabaseStore:
        """Create an empty in-memory Derby database in this JVM. It needs no server and only works in local mode."""
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                "executors cannot reach a database inside this process; give a JDBC address"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:tillwise_{uuid.uuid4().hex};create=true")

    def exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            pattern = _validate_identifier(name).replace(
                "_", metadata.getSearchStringEscape() + "_"
            )
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), pattern, None
                )
            ) as tables:
                return tables.next()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if not self.exists(name):
            raise InputError(f"{name}: no such table in the database")
        table_df = self._load(dbtable=name)
        key_field = next(
            (field for field in table_df.schema if field.name.lower() == "shop_id"),
            None,
        )
        if key_field is None or not isinstance(key_field.dataType, IntegralType):
            return table_df
        (column,) = self._quoted([key_field.name])
        boundaries = self._range_starts(name, column)[1:]
        if not boundaries:
            return table_df
        predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        predicates += [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            f"{column} >= {boundaries[-1]}",
        ]
        partitioned_df = self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self._options
        )
        return partitioned_df.coalesce(self._connections)

    def suggest_types(self, name: str, column_types: Mapping[str, str]) -> None:
        self.column_types[name] = {**column_types, **self.column_types.get(name, {})}

    def columns(self, name: str) -> list[ColumnMetadata]:
        with self._connection() as connection:
            query = f"SELECT * FROM {_validate_identifier(name)} WHERE 1 = 0"
            with closing(
                connection.createStatement().executeQuery(query)
            ) as result_set:
                metadata = result_set.getMetaData()
                getters = (
                    metadata.getColumnName,
                    metadata.getColumnType,
                    metadata.getColumnTypeName,
                    metadata.getPrecision,
                )
                positions = range(1, metadata.getColumnCount() + 1)
                return [
                    ColumnMetadata(
                        *(getter(i) for getter in getters), metadata.getScale(i)
                    )
                    for i in positions
                ]

    def _range_starts(self, name: str, column: str) -> list[int]:
        """Return partition lower bounds, bisecting the id range to balance rows across connections despite skew."""
        with self._connection() as connection:

            def query_stats(condition: str) -> list[int]:
                query = f"SELECT COUNT(*), MIN({column}), MAX({column}) FROM {name} WHERE {column} {condition}"
                with closing(
                    connection.createStatement().executeQuery(query)
                ) as result_set:
                    result_set.next()
                    return [result_set.getLong(position) for position in (1, 2, 3)]

            def split_range(row_count: int, min_id: int, max_id: int) -> list[int]:
                if (
                    row_count
                    <= max(_ROWS_PER_CONNECTION, total_rows / self._connections)
                    or min_id == max_id
                ):
                    return [min_id] if row_count else []
                midpoint = (min_id + max_id) // 2
                conditions = (
                    f"BETWEEN {min_id} AND {midpoint}",
                    f"BETWEEN {midpoint + 1} AND {max_id}",
                )
                return [
                    start
                    for condition in conditions
                    for start in split_range(*query_stats(condition))
                ]

            total_rows, *bounds = query_stats("IS NOT NULL")
            return split_range(total_rows, *bounds)

    def _write(self, name: str, df: DataFrame, keep_old: bool) -> None:
        staging_table = f"{_validate_identifier(name)}_{uuid.uuid4().hex[:12]}"
        old_table = f"{staging_table}_old"
        columns = ", ".join(self._quoted(df.columns))
        insert_sql = (
            f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}"
        )
        try:
            self._stage(df, staging_table, self.column_types.get(name, {}))
            if not self.exists(name):
                self._rename({staging_table: name})
            elif keep_old:
                self._transact(insert_sql)
            elif self.columns(name) == self.columns(staging_table):
                self._transact(f"DELETE FROM {name}", insert_sql)
            else:
                self._rename({name: old_table, staging_table: name})
        finally:
            for table in filter(self.exists, (staging_table, old_table)):
                self._transact(f"DROP TABLE {table}")

    def _rename(self, renames: Mapping[str, str]) -> None:
        """Atomically rename tables in the given order."""
        with self._connection() as connection:
            product = connection.getMetaData().getDatabaseProductName()
        if product in _ATOMIC_RENAME_DATABASES:
            self._transact(
                "RENAME TABLE "
                + ", ".join(f"{old} TO {new}" for old, new in renames.items())
            )
        else:
            statement = (
                "RENAME TABLE {} TO {}"
                if product == "Apache Derby"
                else "ALTER TABLE {} RENAME TO {}"
            )
            self._transact(*(statement.format(*pair) for pair in renames.items()))

    def _stage(
        self, df: DataFrame, staging_table: str, column_types: Mapping[str, str]
    ) -> None:
        """Write each row to the staging table exactly once.

        A task that fails just after committing is retried and inserts duplicates. A row count check detects
        this, and the table is then rewritten.
        """
        # Materializing first also keeps the connection limit from capping upstream parallelism.
        materialized_df, metrics = materialize_with_metrics(
            df, rows_written=F.count("*")
        )
        for _ in range(_MAX_STAGING_ATTEMPTS):
            self._save(materialized_df, staging_table, column_types)
            (staged_count,) = self._load(
                query=f"SELECT COUNT(*) AS staged FROM {staging_table}"
            ).first()
            if staged_count == metrics["rows_written"]:
                return
        raise RuntimeError(
            f"{staged_count} rows reached the database instead of {metrics['rows_written']}"
        )

    def _load(self, **read_options) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, **(self._options | read_options))
            .load()
        )

    def _save(self, df: DataFrame, name: str, column_types: Mapping[str, str]) -> None:
        options = {"numPartitions": self._connections} | self._options
        if column_types:
            options["createTableColumnTypes"] = ", ".join(
                f"{col} {sql_type}" for col, sql_type in column_types.items()
            )
        df.write.format("jdbc").mode("overwrite").options(
            url=self.url, dbtable=name, **options
        ).save()

    def _quoted(self, columns: list[str]) -> list[str]:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString().strip()
        return [
            f"{quote}{column}{quote}" for column in map(_validate_identifier, columns)
        ]

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        if "driver" not in self._options:
            return closing(java.sql.DriverManager.getConnection(self.url, properties))
        # A driver class added with `--jars` is only visible to Spark's class loader.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        return closing(
            loader.loadClass(self._options["driver"])
            .newInstance()
            .connect(self.url, properties)
        )


def _validate_identifier(identifier: str) -> str:
    """Reject anything but a plain table or column name, to prevent SQL injection."""
    if not re.fullmatch(r"[A-Za-z]\w*", identifier, re.ASCII):
        raise ValueError(f"{identifier!r} is not a plain table or column name")
    return identifier
