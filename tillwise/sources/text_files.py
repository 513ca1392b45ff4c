"""Read untyped CSV and JSON files, matching columns by name and enforcing the declared types."""

import re
from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.folders import Folder
from tillwise.sources.schemas import InputError

FORMATS = ("csv", "json")

# Matches Spark's error messages for malformed records and for CSV headers that differ between files.
_PARSE_ERROR_PATTERN = re.compile(
    r"(?:Malformed records are detected in record parsing|CSV header does not conform).{0,200}"
)
_UNNAMED_COLUMN_PATTERN = re.compile(r"_c\d+")


class Layout(NamedTuple):
    """The schema and reader options for a set of text files."""

    schema: StructType
    options: dict[str, str]


def build_strict_options(
    schema: StructType, options: Mapping[str, str]
) -> dict[str, str]:
    """Return reader options that fail on malformed records. Only all-string schemas default to PERMISSIVE mode."""
    return {
        "mode": "PERMISSIVE" if _is_string_schema(schema) else "FAILFAST",
        "enforceSchema": "false",
        **options,
    }


def resolve_layout(
    source: Folder,
    file_format: str,
    declared_schema: StructType,
    options: Mapping[str, str],
) -> Layout:
    """Infer the files' columns and apply the declared types, raising `InputError` if a record does not conform.

    Column names come from JSON keys or the CSV header, which is auto-detected unless the `header` option is set.
    Headerless CSV must start with the declared columns in order. Validation takes one full scan of the files.
    """

    def load(schema: StructType | None = None, **overrides: str) -> DataFrame:
        return source.spark.read.load(
            source.path, file_format, schema, **(dict(options) | overrides)
        )

    if file_format == "csv" and "header" not in options:
        first_row_values = {str(value).lower() for value in load().first() or ()}
        options = {
            **options,
            "header": str(
                not first_row_values.isdisjoint(declared_schema.names)
            ).lower(),
        }
    inferred_schema = load(primitivesAsString="true").schema
    if not inferred_schema.names:
        return Layout(declared_schema, build_strict_options(declared_schema, options))

    unnamed = [
        name
        for name in inferred_schema.names
        if _UNNAMED_COLUMN_PATTERN.fullmatch(name)
    ]
    missing = [
        name
        for name in declared_schema.names
        if name not in map(str.lower, inferred_schema.names)
    ]
    is_positional = file_format == "csv" and str(options["header"]).lower() != "true"
    if is_positional and len(unnamed) < len(missing):
        raise InputError(
            f"{source.name}: a column is missing; {len(unnamed)} are too few for {', '.join(missing)}"
        )
    renames = dict(zip(unnamed, missing)) if is_positional else {}
    declared_types = {field.name: field.dataType for field in declared_schema}
    renamed_fields = (
        (renames.get(field.name, field.name), field.dataType)
        for field in inferred_schema
    )
    schema = StructType(
        [
            StructField(name, declared_types.get(name.lower(), dtype))
            for name, dtype in renamed_fields
        ]
    )
    layout = Layout(schema, build_strict_options(declared_schema, options))
    try:
        load(schema, **layout.options).write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException) as error:
        if error_match := _PARSE_ERROR_PATTERN.search(
            getattr(error, "_stackTrace", None) or str(error)
        ):
            raise InputError(
                f"{source.name}: does not fit {schema.simpleString()}. {error_match[0]}"
            ) from error
        raise
    return layout


def to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _is_string_schema(schema: StructType) -> bool:
    return schema == to_string_schema(schema)
