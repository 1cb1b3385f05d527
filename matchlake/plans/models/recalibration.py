"""Isotonic regression from market probabilities to observed outcome frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.numbers import round_for_comparison
from matchlake.plans.market.closing import unpivot_forecasts


def fit_isotonic_calibration(priced: DataFrame) -> DataFrame:
    """Fit least-squares calibrated probabilities per outcome, non-decreasing in the market probability.

    Forecasts are first binned by whole percent, which leaves at most 101 rows per outcome. Each bin is
    fitted with the max-min formula: the maximum, over all starts at or before it, of the minimum hit
    rate of a range from that start to an end at or after it.
    """
    percent_bin = (
        F.floor(round_for_comparison(100 * F.col("fair_prob")))
        .cast("int")
        .alias("market_percent")
    )
    bin_counts = (
        unpivot_forecasts(priced)
        .groupBy("outcome", percent_bin)
        .agg(F.count("*").alias("forecasts"), F.count_if("happened").alias("happened"))
    )
    window = Window.partitionBy("outcome").orderBy("market_percent")
    running_totals = {
        name: F.sum(name).over(window) for name in ("forecasts", "happened")
    }

    def min_hit_rate(start: Column) -> Column:
        def hit_rate(end: Column) -> Column:
            return (end["happened"] - start["happened"]) / (
                end["forecasts"] - start["forecasts"]
            )

        return F.array_min(F.transform("ends", hit_rate))

    return (
        bin_counts.withColumn(
            "before",
            F.struct(
                *(
                    (total - F.col(name)).alias(name)
                    for name, total in running_totals.items()
                )
            ),
        )
        .withColumn(
            "after",
            F.struct(*(total.alias(name) for name, total in running_totals.items())),
        )
        .withColumn("starts", F.collect_list("before").over(window))
        .withColumn(
            "ends",
            F.collect_list("after").over(
                window.rowsBetween(0, Window.unboundedFollowing)
            ),
        )
        .select(
            *bin_counts.columns,
            F.array_max(F.transform("starts", min_hit_rate)).alias("calibrated_prob"),
        )
    )
