"""Access the marketplace's input tables and resolve addresses to stores."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.folders import get_checkpoint_folder
from tillwise.functions.calendar import is_in_date_range
from tillwise.plans.stages import materialize
from tillwise.sources import schemas, text_files
from tillwise.sources.catalog import CatalogStore
from tillwise.sources.database import DatabaseStore
from tillwise.sources.stores import FolderStore, Store

Address = str | os.PathLike | Store

FILES_PER_BATCH = 10_000

_INPUT_TABLES = ("shop_info", "shop_changes", "user_pay", "user_view", "event_lines")


def open_store(
    spark: SparkSession, address: Address | None, store_type: type[Store] = Store
) -> Store:
    """Open `jdbc:...`, `catalog:<database>` or a folder. If `address` is None, use a new folder in the workspace.

    Jobs that require a specific store can pass `store_type` to fail fast on any other.
    """
    if address is None:
        store = FolderStore(spark, get_checkpoint_folder(spark).fresh("results").path)
    elif isinstance(address, Store):
        store = address
    elif str(address).startswith("jdbc:"):
        store = DatabaseStore(spark, address)
    elif str(address).startswith("catalog:"):
        store = CatalogStore(spark, address.removeprefix("catalog:"))
    else:
        store = FolderStore(spark, os.fspath(address))
    if not isinstance(store, store_type):
        raise ValueError(
            f"this job needs a {store_type.__name__}, not a {type(store).__name__}"
        )
    return store


@dataclass(frozen=True)
class Marketplace:
    """The input tables, each validated against its declared schema on first access.

    Events and their raw lines share one store; the shop table and its change log may use another. `stored_as`
    maps an input to another table, such as 'user_pay' to the 'kept_payments' of an upstream job. For `parse_text`
    see `schemas.conform_to_schema`. Streams read at most `files_per_batch` files per micro-batch.
    """

    event_store: Store
    shop_store: Store | None = None
    stored_as: Mapping[str, str] = field(default_factory=dict)
    parse_text: bool = False
    files_per_batch: int = FILES_PER_BATCH
    period: tuple[date, date] | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.stored_as) - set(_INPUT_TABLES):
            raise schemas.InputError(
                f"{min(unknown)}: no such input; the inputs are {', '.join(_INPUT_TABLES)}"
            )

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Marketplace:
        return source if isinstance(source, cls) else cls(open_store(spark, source))

    def during(self, start_date: date, end_date: date) -> Marketplace:
        """Return a copy with events filtered to this date range. Warehouse tables are partition-pruned by month."""
        return replace(self, period=(start_date, end_date))

    @cached_property
    def shops(self) -> DataFrame:
        return self._read(
            self.shop_store or self.event_store, "shop_info", schemas.SHOPS
        )

    @cached_property
    def checked_shops(self) -> DataFrame:
        """The shop table after a scan that validates its primary key, for jobs that publish their results."""
        return schemas.validate_shop_key(self.shops)

    @cached_property
    def shop_changes(self) -> DataFrame:
        return self._read(
            self.shop_store or self.event_store, "shop_changes", schemas.SHOP_CHANGES
        )

    @cached_property
    def payments(self) -> DataFrame:
        return self._read(self.event_store, "user_pay", schemas.EVENTS)

    @cached_property
    def views(self) -> DataFrame:
        return self._read(self.event_store, "user_view", schemas.EVENTS)

    @cached_property
    def loaded_payments(self) -> DataFrame:
        """Payments with their `load_date`, a column that most jobs do not require from the warehouse."""
        return self._read(self.event_store, "user_pay", schemas.LOADED_EVENTS)

    @cached_property
    def loaded_views(self) -> DataFrame:
        """Views with their `load_date`."""
        return self._read(self.event_store, "user_view", schemas.LOADED_EVENTS)

    @cached_property
    def event_lines(self) -> DataFrame:
        return self._read(self.event_store, "event_lines", schemas.EVENT_LINES)

    def report_inputs(self) -> dict[str, DataFrame]:
        """Return the three validated input tables of the standard reports, keyed by name."""
        return {
            "user_pay": self.payments,
            "user_view": self.views,
            "shop_info": self.checked_shops,
        }

    def create_views(self) -> None:
        """Register the `report_inputs` as temporary views for `spark.sql`."""
        for name, df in self.report_inputs().items():
            df.createOrReplaceTempView(name)

    def stream(self, table: str, schema: StructType) -> DataFrame:
        """Read an event table as a file stream, with the same validation as a batch read."""
        if not isinstance(self.event_store, FolderStore):
            raise ValueError("streams are read from a folder of files")
        df = self.event_store.stream(
            self.stored_as.get(table, table),
            self._expected(schema),
            self.files_per_batch,
        )
        return schemas.conform_to_schema(df, schema, table, self.parse_text)

    def _expected(self, schema: StructType) -> StructType:
        """Return the read schema to enforce on untyped file formats."""
        return text_files.to_string_schema(schema) if self.parse_text else schema

    def _read(self, store: Store, table: str, schema: StructType) -> DataFrame:
        raw_df = store.read(self.stored_as.get(table, table), self._expected(schema))
        period = self.period if "time_stamp" in schema.names else None
        if period and schemas.EVENT_MONTH in raw_df.columns:
            raw_df = raw_df.filter(
                F.col(schemas.EVENT_MONTH).between(*(f"{day:%Y-%m}" for day in period))
            )
        df = schemas.conform_to_schema(raw_df, schema, table, self.parse_text)
        if period:
            df = df.filter(is_in_date_range(*period))
        # Materializing avoids repeated database reads, gives a consistent snapshot, and lets Spark know its size.
        return materialize(df) if isinstance(store, DatabaseStore) else df


Source = Address | Marketplace
