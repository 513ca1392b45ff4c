"""User spend at shops: per-user totals, average per payer, and maximum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import turnover
from tillwise.operators.events import listed, count_by_shop
from tillwise.plans.joins import lookup, prune_if_broadcastable
from tillwise.plans.ranking import ranking_order, top_n_per_group


def count_user_payments(payments: DataFrame) -> DataFrame:
    """Count `payments` per shop and user. Payments with a null user form one group per shop."""
    return payments.groupBy("shop_id", "user_id").agg(F.count("*").alias("payments"))


def compute_user_spend(
    payments: DataFrame, shops: DataFrame, *shop_cols: str
) -> DataFrame:
    """Return `payments` and `spend` per non-null user and listed shop, along with `shop_cols`."""
    user_counts = count_user_payments(payments.filter("user_id IS NOT NULL"))
    priced = lookup(
        user_counts,
        shops.select("shop_id", "per_pay", *shop_cols),
        "shop_id",
        traffic=payments,
    )
    return priced.select(
        "shop_id", "user_id", *shop_cols, "payments", turnover().alias("spend")
    )


def build_spend_profile(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the `shops` that have payments, adding `payments`, `payers`, `avg_spend` and `max_spend`.

    Payments with a null user raise the average spend but do not add a payer. For `max_spend` they count as
    one user with zero spend, which only matters if the price is negative or the shop has no other payers.
    """
    return build_spend_profile_from_counts(
        count_user_payments(prune_if_broadcastable(payments, shops, "shop_id")), shops
    )


def build_spend_profile_from_counts(
    user_counts: DataFrame, shops: DataFrame
) -> DataFrame:
    """Like `build_spend_profile`, but for payments already aggregated by `count_user_payments`."""
    known_user_payments = F.when(F.col("user_id").isNull(), 0).otherwise(
        F.col("payments")
    )
    per_shop = user_counts.groupBy("shop_id").agg(
        F.min(known_user_payments).alias("fewest"),
        F.max(known_user_payments).alias("most"),
        F.sum("payments").alias("payments"),
        F.count("user_id").alias("payers"),
    )
    return per_shop.join(shops, "shop_id").select(
        *shops.columns,
        "payments",
        "payers",
        F.try_divide(turnover(), "payers").cast("double").alias("avg_spend"),
        F.greatest(turnover("fewest"), turnover("most")).alias("max_spend"),
    )


def rank_top_spenders(payments: DataFrame, shops: DataFrame, n: int) -> DataFrame:
    """Return each listed shop's top `n` users by payment count, with their share of the shop's payments."""
    user_counts = count_user_payments(payments.filter("user_id IS NOT NULL"))
    top_users = top_n_per_group(
        user_counts, ["shop_id"], ranking_order("payments", "user_id"), n
    )
    shop_totals = listed(count_by_shop(payments, "shop_payments"), shops, "per_pay")
    return top_users.join(shop_totals, "shop_id").select(
        "shop_id",
        "place",
        "user_id",
        "payments",
        turnover().alias("spend"),
        F.try_divide("payments", "shop_payments").alias("payment_share"),
    )
