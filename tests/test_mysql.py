"""Test the SQL issued by publish, using a fake with MySQL's identifier quoting and case-sensitive names."""

import re
from contextlib import closing
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from tillwise.sources.database import DatabaseStore


class FakeMySql(DatabaseStore):
    """A fake MySQL store that tracks each table's column types and records write statements."""

    def __init__(self, spark):
        # Placeholder JDBC URL; no connection is ever opened.
        super().__init__(
            spark,
            "jdbc:mysql://db.invalid/reports?useUnicode=true&characterEncoding=utf8",
        )
        self.tables: dict[str, dict[str, str]] = {}
        self.sent: list[str] = []

    def read(self, name, schema=None):
        return None

    def _stage(self, df, staging_table, column_types):
        self.tables[staging_table] = dict(df.dtypes) | column_types

    def _connection(self):
        metadata = SimpleNamespace(
            getDatabaseProductName=lambda: "MySQL",
            getIdentifierQuoteString=lambda: "`",
            getSearchStringEscape=lambda: "\\",
            storesUpperCaseIdentifiers=lambda: False,
            storesLowerCaseIdentifiers=lambda: False,
            getTables=self._find_tables,
        )
        statement = SimpleNamespace(
            executeUpdate=self._update, executeQuery=self._query
        )
        return closing(
            Mock(getMetaData=lambda: metadata, createStatement=lambda: statement)
        )

    def _find_tables(self, catalog, schema, pattern, table_types):
        name_regex = re.sub(r"(?<!\\)_", ".", pattern).replace("\\_", "_")
        return Mock(
            next=lambda: any(re.fullmatch(name_regex, name) for name in self.tables)
        )

    def _query(self, query):
        columns = [None, *self.tables[re.search(r"FROM (\w+)", query)[1]].items()]
        metadata = SimpleNamespace(
            getColumnCount=lambda: len(columns) - 1,
            getColumnName=lambda index: columns[index][0],
            getColumnTypeName=lambda index: columns[index][1],
            **dict.fromkeys(
                ("getColumnType", "getPrecision", "getScale"), lambda index: 0
            ),
        )
        return Mock(getMetaData=lambda: metadata)

    def _update(self, statement):
        self.sent.append(re.sub(r"_[0-9a-f]{12}", "_new", statement))
        for old_name, new_name in re.findall(r"(\w+) TO (\w+)", statement):
            self.tables[new_name] = self.tables.pop(old_name)
        if statement.startswith("DROP TABLE "):
            del self.tables[statement.split()[-1]]


@pytest.fixture
def rates(spark):
    return spark.sql("SELECT 1L AS shopid, '100.0%' AS retentionrate")


def test_publish_with_same_schema_reloads_table_using_backtick_quotes(spark, rates):
    database = FakeMySql(spark)
    database.tables = {"retentionRate": dict(rates.dtypes)}
    database.publish("retentionRate", rates)
    assert database.sent == [
        "DELETE FROM retentionRate",
        "INSERT INTO retentionRate (`shopid`, `retentionrate`) SELECT `shopid`, `retentionrate` FROM retentionRate_new",
        "DROP TABLE retentionRate_new",
    ]
