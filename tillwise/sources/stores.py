"""The base class for table stores and its file-based implementation."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.folders import Folder
from tillwise.functions.calendar import week_number
from tillwise.sources import text_files
from tillwise.sources.schemas import InputError
from tillwise.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "ignore", "error")


class TableExistsError(RuntimeError):
    """Raised when publishing to an existing table in mode 'error'. The table is left unchanged."""


class Store(ABC):
    """A storage backend for named tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table. `schema` applies only to untyped storage formats."""

    @abstractmethod
    def _write(self, name: str, df: DataFrame, keep_old: bool) -> None:
        """Append `df` if `keep_old` is set, otherwise overwrite the table, without exposing partial writes."""

    def suggest_types(self, name: str, column_types: Mapping[str, str]) -> None:
        """Suggest database types for some of a table's columns. Ignored by stores without configurable types."""

    def publish(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write `df` to the table `name` and return the table's resulting contents.

        Every mode creates a missing table. An existing one is replaced ('overwrite'), appended to ('append'),
        left unchanged ('ignore'), or left unchanged with a `TableExistsError` ('error').
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        log.info("publishing %s in mode %s", name, mode)
        if mode == "overwrite" or not self.exists(name):
            self._write(name, df, keep_old=False)
        elif mode == "append":
            self._write(name, df, keep_old=True)
        elif mode == "error":
            raise TableExistsError(f"table {name} already exists")
        return self.read(name)


class FolderStore(Store):
    """A store backed by files in a folder.

    Reads externally produced files from `<name>.<format>` or `<name>/`, using the given Spark reader
    `options`. Writes versioned Parquet tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ):
        super().__init__(spark)
        self.folder = Folder(spark, path)
        self._format = file_format
        self._options = options

    def table(self, name: str, partition: Column | None = None) -> VersionedTable:
        return VersionedTable(self.folder / name, partition)

    def timeline(self, name: str, time_col: str = "time_stamp") -> VersionedTable:
        """Return a table partitioned by the week of `time_col` and sorted by that column."""
        return VersionedTable(self.folder / name, week_number(time_col), time_col)

    def exists(self, name: str) -> bool:
        return self.table(name).exists() or self._delivered(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if self.table(name).exists():
            return self.table(name).read()
        source = self.folder / self._require_delivered(name)
        options = self._options
        if schema is None or self._format not in text_files.FORMATS:
            return self.spark.read.load(source.path, self._format, **options)
        schema, options = text_files.resolve_layout(
            source, self._format, schema, options
        )
        return self.spark.read.load(source.path, self._format, schema, **options)

    def stream(self, name: str, schema: StructType, files_per_batch: int) -> DataFrame:
        """Stream a table's source files: existing files first, then new ones as they arrive.

        The columns are inferred from existing files so that the caller can validate them. An empty
        folder is expected to receive files with the declared `schema`.
        """
        is_text = self._format in text_files.FORMATS
        is_empty_folder = (self.folder / name).exists() and not self.exists(name)
        entry = name if is_empty_folder else self._require_delivered(name)
        options = self._options
        if is_empty_folder:
            options = (
                text_files.build_strict_options(schema, options) if is_text else options
            )
        elif is_text:
            schema, options = text_files.resolve_layout(
                self.folder / entry, self._format, schema, options
            )
        else:
            schema = self.read(name).schema
        # Spark only streams from directories and globs, so wrap a single file name in braces to make it a glob.
        source = self.folder / (
            f"{{{entry}}}" if (self.folder / entry).is_file() else entry
        )
        return self.spark.readStream.load(
            source.path,
            self._format,
            schema,
            maxFilesPerTrigger=files_per_batch,
            **options,
        )

    def _write(self, name: str, df: DataFrame, keep_old: bool) -> None:
        table = self.table(name)
        if not keep_old:
            table.replace(df)
        elif table.exists():
            table.append(df)
        else:
            table.replace(self.read(name, df.schema).unionByName(df))

    def _delivered(self, name: str) -> str | None:
        """Return the file or folder name of the table's source data, ignoring leftovers from interrupted writes."""
        if (self.folder / f"{name}.{self._format}").exists():
            return f"{name}.{self._format}"
        entries = (self.folder / name).names()
        return (
            name
            if any(not re.fullmatch(r"rows-[0-9a-f]{32}", entry) for entry in entries)
            else None
        )

    def _require_delivered(self, name: str) -> str:
        entry = self._delivered(name)
        if entry is None:
            raise InputError(f"{name}: no such table in {self.folder.path}")
        return entry
