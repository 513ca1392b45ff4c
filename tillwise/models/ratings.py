"""Estimate shop ratings from customer behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import event_date
from tillwise.functions.measures import MAX_SCORE
from tillwise.models.fitting import feature_columns, fit_ridge_regression
from tillwise.operators.events import union_with_indicators
from tillwise.plans.stages import materialize_with_metrics, run_concurrently

_FOLDS = 5
# Ridge penalty strength, expressed as an equivalent number of shops.
_PENALTY_SHOPS = 20

# Mostly loyalty metrics: highly rated shops retain their payers longer and are visited more often.
_FEATURES = {
    "has_payers": "IF(payers > 0, 1, 0)",
    "payers": "ln(1 + payers)",
    "payments_per_payer": "ln((1 + payments) / (1 + payers))",
    "typical_payments": "log_payments / (payers + 1)",
    "typical_stay": "log_stay / (payers + 1)",
    "mean_stay": "ln(1 + stay / (payers + 1))",
    "repeat_share": "repeaters / (payers + 1)",
    "few_payers": "1 / (payers + 1)",
    "payers_per_visitor": "ln((1 + payers) / (1 + visitors))",
    "payments_per_view": "ln((1 + payments) / (1 + views))",
    "price": "log1p(greatest(per_pay, 0))",
}


def build_shop_features(
    payments: DataFrame, views: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return customer behaviour features and the `known_score` (null if invalid) for every shop."""
    payment_date = F.when(F.col("payments") == 1, event_date())
    per_user = (
        union_with_indicators(payments, views)
        .filter("user_id IS NOT NULL")
        .groupBy("shop_id", "user_id")
        .agg(
            F.sum("payments").alias("paid"),
            F.sum("views").alias("viewed"),
            F.datediff(F.max(payment_date), F.min(payment_date)).alias("days"),
        )
    )
    aggregations = {
        "visitors": "count(*)",
        "payers": "count_if(paid > 0)",
        "repeaters": "count_if(days > 0)",
        "payments": "sum(paid)",
        "views": "sum(viewed)",
        "stay": "sum(days)",
        "log_payments": "sum(CAST(ln(greatest(paid, 1)) AS decimal(8,6)))",
        "log_stay": "sum(CAST(ln(1 + days) AS decimal(8,6)))",
    }
    per_shop = per_user.groupBy("shop_id").agg(
        *(F.expr(expr).alias(name) for name, expr in aggregations.items())
    )
    return (
        shops.join(per_shop, "shop_id", "left")
        .fillna(0, list(aggregations))
        .selectExpr(
            "shop_id",
            f"IF(score BETWEEN 0 AND {MAX_SCORE}, score, NULL) AS known_score",
            *feature_columns(_FEATURES),
        )
    )


def estimate_scores(
    payments: DataFrame, views: DataFrame, shops: DataFrame
) -> DataFrame:
    """Predict an `estimate` for every shop and use it to impute missing ratings in `filled_score`.

    Predictions are out-of-fold, with shops hashed into folds by id. No rating leaks into its own estimate,
    so the error on rated shops indicates the error to expect on unrated ones.
    """
    fold = F.col("fold")
    features_with_folds = build_shop_features(payments, views, shops).withColumn(
        "fold", F.pmod(F.xxhash64("shop_id"), F.lit(_FOLDS))
    )
    train_filters = [
        F.col("known_score").isNotNull() & (fold != held_out)
        for held_out in range(_FOLDS)
    ]
    features, train_counts = materialize_with_metrics(
        features_with_folds,
        **{f"fold_{i}": F.count_if(train_filters[i]) for i in range(_FOLDS)},
    )

    def fit_fold(held_out: int) -> Column:
        num_examples = train_counts[f"fold_{held_out}"]
        if not num_examples:
            return F.lit(MAX_SCORE / 2)
        return fit_ridge_regression(
            features.filter(train_filters[held_out]),
            "known_score",
            _PENALTY_SHOPS / num_examples,
        )

    estimate = F.array(
        run_concurrently(features.sparkSession, fit_fold, range(_FOLDS))
    )[fold.cast("int")]
    return features.withColumn(
        "estimate", F.least(F.greatest(estimate, F.lit(0)), F.lit(MAX_SCORE))
    ).selectExpr(
        "shop_id",
        "known_score",
        "estimate",
        "coalesce(known_score, estimate) AS filled_score",
    )
