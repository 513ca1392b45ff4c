"""Parse, validate and route raw text lines of the form `user_id,shop_id,yyyy-MM-dd HH:mm:ss`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import is_missing, parse_id, parse_time, stripped
from tillwise.operators.events import EVENT_KEY

# Valid lines go to their feed's typed table; all other lines go to the quarantine table.
FEED_TABLES = {"pay": "pay_events", "view": "view_events"}
QUARANTINE_TABLE = "quarantined_lines"

# Maps each field, in input order, to its parser and the status assigned when parsing fails.
_FIELD_PARSERS = {
    "user_id": (parse_id, "bad_user"),
    "shop_id": (parse_id, "bad_shop"),
    "time_stamp": (parse_time, "bad_time"),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` column ('ok' or the first validation error) and typed fields for valid lines."""
    # Splitting into one extra token is enough to detect lines with too many fields.
    tokenized = lines.withColumn(
        "pieces", F.split("line", ",", len(_FIELD_PARSERS) + 1)
    )
    raw_fields = tokenized.withColumns(
        {
            f"{name}_text": stripped(F.get("pieces", index))
            for index, name in enumerate(_FIELD_PARSERS)
        }
    )
    parsed = raw_fields.withColumns(
        {
            name: parse(F.col(f"{name}_text"))
            for name, (parse, _) in _FIELD_PARSERS.items()
        }
    )

    is_known_feed = F.coalesce(F.col("feed").isin(list(FEED_TABLES)), F.lit(False))
    status = F.when(~is_known_feed, "bad_feed").when(
        ~F.array_size("pieces").eqNullSafe(len(_FIELD_PARSERS)), "bad_shape"
    )
    for name, (_, error_status) in _FIELD_PARSERS.items():
        status = status.when(
            F.col(name).isNull() & ~is_missing(F.col(f"{name}_text")), error_status
        )
    is_valid = F.col("status") == "ok"
    return parsed.withColumn("status", status.otherwise("ok")).select(
        *lines.columns,
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in _FIELD_PARSERS),
    )


def route_lines(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split `parse_lines` output by destination table. Each line goes to exactly one table."""
    valid_lines = parsed.filter("status = 'ok'")
    tables = {
        table: valid_lines.filter(F.col("feed") == feed).select(
            "line_id", "file_name", *EVENT_KEY
        )
        for feed, table in FEED_TABLES.items()
    }
    tables[QUARANTINE_TABLE] = parsed.filter("status <> 'ok'").select(
        "line_id", "feed", "file_name", "line", "status"
    )
    return tables


def union_routed_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables from `route_lines` into one row per stored line, with its feed, status and parsed fields."""
    all_lines = tables[QUARANTINE_TABLE]
    for feed, table in FEED_TABLES.items():
        valid_lines = tables[table].withColumns(
            {"feed": F.lit(feed), "status": F.lit("ok")}
        )
        all_lines = all_lines.unionByName(valid_lines, allowMissingColumns=True)
    return all_lines.select("line_id", "feed", "status", *EVENT_KEY)


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Summarize `parse_lines` output per file: total lines, lines per destination and latest valid timestamp."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.expr("count_if(status = 'ok' AND feed = 'pay')").alias("payments"),
        F.expr("count_if(status = 'ok' AND feed = 'view')").alias("views"),
        F.expr("count_if(status <> 'ok')").alias("rejected"),
        F.max("time_stamp").alias("latest_time"),
    )
