"""Reconcile city and category codes with their names by majority vote among shops that have both."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import city_number
from tillwise.plans.joins import lookup
from tillwise.plans.stages import materialize


class RepairResult(NamedTuple):
    """A lookup table from code to canonical name (`menu`), and the `shops` with repaired codes and names."""

    menu: DataFrame
    shops: DataFrame


def repair_cities(shops: DataFrame) -> RepairResult:
    return _repair_by_majority_vote(
        shops.withColumn("city_number", city_number()),
        "city_number",
        "city_name",
        "city_filled",
    )


def repair_categories(shops: DataFrame) -> RepairResult:
    return _repair_by_majority_vote(
        shops, "cate_3_code", "cate_3_name", "category_filled"
    )


def _repair_by_majority_vote(
    shops: DataFrame, code_col: str, name_col: str, filled_flag_col: str
) -> RepairResult:
    """Fill null codes with the most frequent code for the name, then set each name to the most frequent for its code.

    Ties resolve to the smallest value. Names with no matching code are trimmed and kept.
    """
    shops = shops.withColumn(name_col, F.nullif(F.trim(name_col), F.lit("")))
    pair_counts = materialize(
        shops.dropna(subset=[code_col, name_col]).groupBy(code_col, name_col).count()
    )
    code_by_name = pair_counts.groupBy(name_col).agg(
        F.expr(f"min_by({code_col}, struct(-count, {code_col})) AS voted_code")
    )
    name_by_code = pair_counts.groupBy(code_col).agg(
        F.expr(f"min_by({name_col}, struct(-count, {name_col})) AS voted_name")
    )
    with_codes = lookup(shops, code_by_name, name_col, "left").withColumns(
        {
            filled_flag_col: F.col(code_col).isNull() & F.col("voted_code").isNotNull(),
            code_col: F.coalesce(code_col, "voted_code"),
        }
    )
    repaired_shops = lookup(
        with_codes, name_by_code, code_col, "left", traffic=shops
    ).withColumn(name_col, F.coalesce("voted_name", name_col))
    return RepairResult(
        name_by_code.toDF(code_col, name_col),
        repaired_shops.drop("voted_code", "voted_name"),
    )
