"""User id erasure for dormant users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.plans.joins import lookup
from tillwise.plans.stages import materialize, materialize_with_metrics


def find_dormant_users(events: DataFrame, inactivity_days: int) -> DataFrame:
    """Return users whose latest `load_date` is more than `inactivity_days` before the latest load date overall."""
    last_loads = events.groupBy("user_id").agg(
        F.max(F.unix_date("load_date")).alias("last_load")
    )
    last_loads, metrics = materialize_with_metrics(
        last_loads, today=F.coalesce(F.max("last_load"), F.lit(0))
    )
    dormant_users = last_loads.filter(
        F.col("user_id").isNotNull()
        & (F.col("last_load") < metrics["today"] - inactivity_days)
    )
    return materialize(
        dormant_users.select("user_id", F.col("user_id").alias("erased_id"))
    )


def erase_user_ids(
    events: DataFrame, dormant_users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return events with the ids from `find_dormant_users` nulled, and `erased_rows` and `erased_users` per shop."""
    flagged_events = lookup(events, dormant_users, "user_id", "left")
    erased_by_shop = flagged_events.filter("erased_id IS NOT NULL").groupBy("shop_id")
    return (
        flagged_events.withColumn(
            "user_id", F.when(F.col("erased_id").isNull(), F.col("user_id"))
        ).select(events.columns),
        erased_by_shop.agg(
            F.count("*").alias("erased_rows"),
            F.count_distinct("erased_id").alias("erased_users"),
        ),
    )
