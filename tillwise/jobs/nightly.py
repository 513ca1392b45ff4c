"""Nightly pipeline that ingests a batch of event lines and shop changes, then refreshes and diffs the reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs import loading, report_tables, upkeep
from tillwise.operators.events import EVENT_KEY
from tillwise.operators.lines import FEED_TABLES
from tillwise.sources.marketplace import Address, Marketplace, Source, open_store
from tillwise.sources.stores import FolderStore
from tillwise.sources.versioned import TransactionId

_ROW_KEY_COLUMNS = ["table_name", "shop_id", "label"]


def nightly_report_refresh(
    spark: SparkSession, source: Source, target: Address | None = None
) -> DataFrame:
    """Ingest event lines and shop changes, republish the seven report tables, and return the changed rows.

    The reports cover the source events and all valid lines ingested so far, using the updated shop list. The diff
    is stored as `report_changes`. Batches are identified by content hash, so reruns are idempotent. An interrupted
    batch is completed on retry and diffed against the report snapshot taken before that batch.
    """
    data = Marketplace.open(spark, source)
    store = open_store(spark, target, FolderStore)
    data.report_inputs()
    txn_id = TransactionId(
        f"night-{_fingerprint(data.event_lines)}-{_fingerprint(data.shop_changes)}"
    )
    snapshot_table = store.table("reports_before")
    changes_table = store.table("report_changes")
    if changes_table.last_applied(txn_id.sender) is None:
        if not snapshot_table.exists():
            report_tables.publish_all(
                store, data.payments, data.views, data.checked_shops
            )
        snapshot_table.replace(_read_report_rows(store), delivery=txn_id)

        loading.load_event_lines(spark, data, store)
        shops = upkeep.merge_shop_changes(spark, data, store)
        payments, views = (
            store.read(FEED_TABLES[feed]).select(EVENT_KEY) for feed in ("pay", "view")
        )
        report_tables.publish_all(
            store, data.payments.union(payments), data.views.union(views), shops
        )
        changes_table.replace(
            _diff_reports(snapshot_table.read(), _read_report_rows(store)),
            delivery=txn_id,
        )
    return changes_table.read()


def _fingerprint(rows: DataFrame) -> str:
    """Return an order-independent content hash of the rows."""
    return str(rows.agg(F.sum(F.xxhash64("*").cast("decimal(28,0)"))).first()[0] or 0)


def _read_report_rows(store: FolderStore) -> DataFrame:
    """Return every published report row with its key columns, main `value` and full `content` as JSON."""
    tables = (
        store.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{table.shop} AS shop_id",
            f"string({table.label}) AS label",
            f"bigint({table.amount}) AS value",
            "to_json(struct(*)) AS content",
        )
        for name, table in report_tables.TABLES.items()
    )
    return reduce(DataFrame.union, tables)


def _diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    joined = old.toDF(*_ROW_KEY_COLUMNS, "old_value", "old").join(
        new.toDF(*_ROW_KEY_COLUMNS, "new_value", "new"), _ROW_KEY_COLUMNS, "full"
    )
    change_kind_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind"
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        *_ROW_KEY_COLUMNS, change_kind_expr, "old_value", "new_value"
    )
