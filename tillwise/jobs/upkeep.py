"""Maintenance jobs that apply new loads and changes to stored tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.measures import sum_or_zero
from tillwise.operators import codes, prices, privacy, shop_list
from tillwise.operators.events import union_with_source
from tillwise.plans.stages import materialize, run_concurrently
from tillwise.sources.marketplace import Address, Marketplace, Source, open_store
from tillwise.sources.stores import FolderStore
from tillwise.sources.versioned import TransactionId
from tillwise.streaming.ledger import TurnoverLedger

log = logging.getLogger(__name__)


def incremental_turnover_refresh(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    cut_after: Sequence[date] = (date(2016, 9, 30), date(2016, 10, 31)),
) -> DataFrame:
    """Merge new loads, including late rows, into `daily_payments` and return daily turnover at current prices.

    Loads are applied in one batch per cutoff date in `cut_after`, plus a final batch up to the latest load.
    The table records the last applied load as a high-water mark, so later runs process only newer loads.
    A load must therefore be complete before a run reads it.
    """
    data = Marketplace.open(spark, source)
    ledger = TurnoverLedger(open_store(spark, target, FolderStore), data.checked_shops)
    latest_load_date = (
        ledger.unapplied(data.loaded_payments).agg(F.max("load_date")).first()[0]
        or date.min
    )
    for batch_end_date in sorted(
        {
            *(cutoff for cutoff in cut_after if cutoff < latest_load_date),
            latest_load_date,
        }
    ):
        ledger.apply_loads(data.loaded_payments, batch_end_date)
    return ledger.read()


def merge_shop_changes(
    spark: SparkSession, source: Source, target: Address | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored shop list, which is seeded from `shop_info`.

    The `shop_state` table retains deleted shops as tombstones. The remaining shops are published as
    `current_shops`, which other jobs can use as their shop list.
    """
    data = Marketplace.open(spark, source)
    store = open_store(spark, target, FolderStore)
    changes = data.shop_changes
    state_table = store.table("shop_state")
    if not state_table.exists():
        state_table.replace(shop_list.unedited_state(data.checked_shops))
    state_table.replace(shop_list.apply_changes(state_table.read(), changes))
    return store.publish("current_shops", shop_list.current_shops(state_table.read()))


def repair_shop_codes(
    spark: SparkSession, source: Source, target: Address | None = None
) -> DataFrame:
    """Publish `repaired_shops`, filling in missing city and category codes from the city and category names.

    Shops without these codes are excluded from popularity rankings. The `city_menu` and `category_menu` lookup
    tables map each code to its canonical name, as selection options for report users.
    """
    store = open_store(spark, target)
    city_repair = codes.repair_cities(Marketplace.open(spark, source).checked_shops)
    category_repair = codes.repair_categories(materialize(city_repair.shops))
    output_columns = [
        "shop_id",
        "city_number",
        "city_name",
        "cate_3_code",
        "cate_3_name",
        "city_filled",
        "category_filled",
    ]
    repaired_shops = category_repair.shops.select(
        *output_columns,
        "per_pay",
        "score",
        F.col("city_number").cast("string").alias("city_code"),
    )
    tables = {
        "repaired_shops": repaired_shops,
        "city_menu": city_repair.menu,
        "category_menu": category_repair.menu,
    }
    return run_concurrently(spark, lambda table: store.publish(*table), tables.items())[
        0
    ].select(output_columns)


def erase_dormant_users(
    spark: SparkSession,
    source: Source,
    target: Address | None = None,
    *,
    quiet_days: int = 365,
) -> DataFrame:
    """Erase ids of users absent from loads for `quiet_days` in the target's event tables; return counts per shop.

    No rows are dropped or merged, so turnover and view counts are preserved. A table missing from the target is read
    from the source and erased before writing, so those ids never reach its files, even if the job is interrupted.
    An existing table is erased in place, and a warning lists any orphaned directories from earlier runs.
    """
    data = Marketplace.open(spark, source)
    store = open_store(spark, target, FolderStore)
    tables = {name: store.table(name) for name in ("user_pay", "user_view")}
    source_events = dict(zip(tables, (data.loaded_payments, data.loaded_views)))
    events = {
        name: table.read() if table.exists() else source_events[name]
        for name, table in tables.items()
    }
    dormant_users = privacy.find_dormant_users(
        union_with_source(*events.values()), quiet_days
    )

    def erase_dormant_ids(name: str) -> DataFrame:
        table = tables[name]
        audit_table = store.table(f"{name}_erasures")
        redacted_events, erasure_counts = privacy.erase_user_ids(
            events[name], dormant_users
        )
        erasure_counts = materialize(erasure_counts)
        if not table.exists() or not erasure_counts.isEmpty():
            # Write the counts first, keyed by the table version they describe; they can't be recomputed after erasure.
            audit_table.append(erasure_counts, TransactionId(name, table.version))
            table.replace(redacted_events)
        table.forget_history()
        if orphaned_paths := table.unused_paths():
            log.warning(
                "earlier runs left folders that may hold erased ids; remove them: %s",
                ", ".join(orphaned_paths),
            )
        return audit_table.read()

    erasures = union_with_source(*run_concurrently(spark, erase_dormant_ids, tables))
    grouped_events = union_with_source(
        *(table.read() for table in tables.values())
    ).groupBy("source", "shop_id")
    event_counts = grouped_events.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_rows"),
        F.count_distinct("user_id").alias("users"),
    )
    combined = event_counts.unionByName(erasures, allowMissingColumns=True)
    return combined.groupBy("source", "shop_id").agg(
        *(sum_or_zero(name).alias(name) for name in combined.columns[2:])
    )


def shop_price_history(
    spark: SparkSession, source: Source, target: Address | None = None
) -> DataFrame:
    """Publish `price_history` with the validity period of each shop price."""
    data = Marketplace.open(spark, source)
    price_history = prices.build_price_history(data.checked_shops, data.shop_changes)
    return open_store(spark, target).publish("price_history", price_history)


def turnover_at_price_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly turnover at the price effective at payment time, to show the error from using the listed price."""
    data = Marketplace.open(spark, source)
    return prices.turnover_at_price_in_force(
        data.payments, data.shops, data.shop_changes
    )


def price_change_response(
    spark: SparkSession, source: Source, *, span_days: int = 14
) -> DataFrame:
    """Measure the change in a shop's payment volume after each price change to inform future pricing."""
    data = Marketplace.open(spark, source)
    return prices.compute_price_response(
        data.payments, data.shops, data.shop_changes, span_days
    )
