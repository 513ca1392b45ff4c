"""Declared schemas and input validation for the marketplace tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class InputError(ValueError):
    """Raised when an input table is missing or invalid."""


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_ATTRIBUTE_FIELDS = _fields(
    city_code=StringType(),
    city_name=StringType(),
    per_pay=IntegerType(),
    score=IntegerType(),
    cate_3_code=IntegerType(),
    cate_3_name=StringType(),
)
SHOP_ATTRIBUTES = [field.name for field in _ATTRIBUTE_FIELDS]

SHOPS = StructType(_fields(shop_id=LongType()) + _ATTRIBUTE_FIELDS)
SHOP_CHANGES = StructType(
    _fields(
        change_id=LongType(),
        shop_id=LongType(),
        changed_at=TimestampNTZType(),
        is_deleted=BooleanType(),
    )
    + _ATTRIBUTE_FIELDS
)
EVENTS = StructType(
    _fields(user_id=LongType(), shop_id=LongType(), time_stamp=TimestampNTZType())
)
LOADED_EVENTS = StructType(EVENTS.fields + _fields(load_date=DateType()))
EVENT_LINES = StructType(
    _fields(
        line_id=LongType(), feed=StringType(), file_name=StringType(), line=StringType()
    )
)

# The partition column of the warehouse's event tables: the 'yyyy-MM' of `time_stamp`, or 'undated'.
EVENT_MONTH = "event_month"

# For each declared type, the source types that can be cast to it losslessly.
# A zoned timestamp becomes the wall-clock time of the session's time zone.
_CONVERTIBLE = {
    LongType: (ByteType, ShortType, IntegerType),
    IntegerType: (ByteType, ShortType),
    TimestampNTZType: (TimestampType,),
}
# Numeric columns that a database may store as decimals. They keep their decimal type.
_MAY_BE_DECIMAL = ("per_pay", "score")
# Code columns that a database may store as integers.
_MAY_BE_INTEGER = ("city_code",)


def conform_to_schema(
    df: DataFrame, schema: StructType, table: str, parse_text: bool = False
) -> DataFrame:
    """Select and cast the declared columns, or raise `InputError` listing every missing or incompatible column.

    Column names match case-insensitively. With `parse_text`, string columns are accepted for any declared type
    and unparsable values become null, which supports warehouses that store every column as a string.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns, errors = [], []
    for expected in schema:
        actual = source_fields.get(expected.name)
        if actual is None:
            errors.append(f"column {expected.name} is missing")
        elif (column := _convert(actual, expected, parse_text)) is None:
            mismatch = f"{actual.dataType.simpleString()}, not {expected.dataType.simpleString()}"
            errors.append(f"column {expected.name} is {mismatch}")
        else:
            columns.append(column)
    if errors:
        raise InputError(f"{table}: " + "; ".join(errors))
    return df.select(columns)


def _convert(
    actual: StructField, expected: StructField, parse_text: bool
) -> Column | str | None:
    actual_type = actual.dataType
    if actual_type == expected.dataType or (
        expected.name in _MAY_BE_DECIMAL and isinstance(actual_type, DecimalType)
    ):
        return (
            expected.name
            if actual.name == expected.name
            else F.col(actual.name).alias(expected.name)
        )
    if isinstance(actual_type, _CONVERTIBLE.get(type(expected.dataType), ())) or (
        expected.name in _MAY_BE_INTEGER
        and isinstance(actual_type, (ShortType, IntegerType, LongType))
    ):
        return F.col(actual.name).cast(expected.dataType).alias(expected.name)
    if parse_text and isinstance(actual_type, StringType):
        return F.col(actual.name).try_cast(expected.dataType).alias(expected.name)
    return None


def validate_shop_key(shops_df: DataFrame) -> DataFrame:
    """Return `shops_df`, or raise `InputError` on a null or duplicate `shop_id`. Duplicates would fan out joins."""
    invalid_row = (
        shops_df.groupBy("shop_id")
        .count()
        .filter("shop_id IS NULL OR count > 1")
        .first()
    )
    if invalid_row is None:
        return shops_df
    if invalid_row.shop_id is None:
        raise InputError("shop_info: shop_id is null")
    raise InputError(
        f"shop_info: shop_id {invalid_row.shop_id} occurs {invalid_row['count']} times"
    )
