"""A persisted daily shop turnover table, updated incrementally without recomputing its history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date
from tillwise.functions.measures import turnover
from tillwise.operators.events import drop_null_timestamps, listed
from tillwise.plans.joins import prune_by_broadcast_or_bloom
from tillwise.sources.stores import FolderStore
from tillwise.sources.versioned import TransactionId, Fold

# Each transaction's version is the ordinal of its last load date.
_WRITER_ID = "loads"
_SHOP_DAY_KEY = ["shop_id", "pay_date"]
_PAYER_DAY_KEY = ["user_id", *_SHOP_DAY_KEY]


class TurnoverLedger:
    """Maintains the `daily_payments` table, using `daily_payers` to deduplicate payers across loads.

    Both tables hold counts for every shop ID, listed or not. The shop list and prices are applied at read time, so
    changes to them affect the full history without a rewrite.

    Each transaction is committed to `daily_payers` first, then merged into `daily_payments`. Each table tracks its
    last applied transaction, so a failure between the two writes needs no repair. A transaction scans only the
    dates in its input and writes no more rows than it receives.
    """

    def __init__(self, store: FolderStore, shops: DataFrame):
        self._payers = store.timeline("daily_payers", "pay_date")
        self._days = store.timeline("daily_payments", "pay_date")
        self._shops = shops

    def read(self) -> DataFrame:
        """Return `payments`, `payers` and `turnover` per listed shop and `pay_date`, with the `last_load` to update it."""
        with_prices = listed(self._days.read(), self._shops, "per_pay")
        return with_prices.select(
            *_SHOP_DAY_KEY,
            "payments",
            "payers",
            turnover().alias("turnover"),
            "last_load"
        )

    def unapplied(self, payments: DataFrame) -> DataFrame:
        """Return the payments loaded after the last applied load."""
        return payments.filter(
            _is_loaded_after("load_date", self._payers.last_applied(_WRITER_ID))
        )

    def apply_loads(self, payments: DataFrame, last_load: date) -> None:
        """Complete any interrupted transaction, then merge the `unapplied` payments through `last_load`."""
        self._catch_up()
        if (self._payers.last_applied(_WRITER_ID) or 0) < last_load.toordinal():
            pending_payments = self.unapplied(payments).filter(
                F.col("load_date") <= last_load.isoformat()
            )
            self._add_payers(
                pending_payments, TransactionId(_WRITER_ID, last_load.toordinal())
            )
            self._catch_up()

    def _add_payers(self, payments: DataFrame, txn_id: TransactionId) -> None:
        """Append payment counts per user, shop and date; `is_new` flags a payer's first row for that shop and date."""
        valid_payments = (
            drop_null_timestamps(payments)
            .filter("shop_id IS NOT NULL")
            .withColumn("pay_date", event_date())
        )
        counts = valid_payments.groupBy(_PAYER_DAY_KEY).agg(
            F.count("*").alias("payments"), F.max("load_date").alias("last_load")
        )
        is_new = F.col("user_id").isNotNull()
        if self._payers.exists():
            existing_payers = prune_by_broadcast_or_bloom(
                self._payers.read_around(valid_payments).filter("is_new"),
                valid_payments,
                _PAYER_DAY_KEY,
            )
            existing_payers = existing_payers.select(
                *_PAYER_DAY_KEY, F.lit(True).alias("known")
            )
            counts = counts.join(existing_payers, _PAYER_DAY_KEY, "left")
            is_new = is_new & F.col("known").isNull()
        self._payers.append(
            counts.select(
                *_PAYER_DAY_KEY, "payments", "last_load", is_new.alias("is_new")
            ),
            txn_id,
        )

    def _catch_up(self) -> None:
        """Merge the latest `daily_payers` transaction into `daily_payments`, unless it is already applied."""
        payers_version = self._payers.last_applied(_WRITER_ID)
        payments_version = self._days.last_applied(_WRITER_ID)
        if payments_version == payers_version:
            return
        payers = self._payers.read_last_written().filter(
            _is_loaded_after("last_load", payments_version)
        )
        daily_agg = Fold(
            _SHOP_DAY_KEY,
            [
                "sum(payments) AS payments",
                "sum(payers) AS payers",
                "max(last_load) AS last_load",
            ],
        )
        deltas = payers.selectExpr(
            *_SHOP_DAY_KEY, "payments", "bigint(is_new) AS payers", "last_load"
        )
        self._days.merge(
            daily_agg(deltas), daily_agg, TransactionId(_WRITER_ID, payers_version)
        )


def _is_loaded_after(load_date_col: str, txn_version: int | None) -> Column:
    return (
        F.lit(True)
        if txn_version is None
        else F.col(load_date_col) > date.fromordinal(txn_version).isoformat()
    )
