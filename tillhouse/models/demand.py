"""Forecast weekly demand per product as the shop's expected volume times the product's share.

Most products sell too little to show their own seasonality, while the shop's total is smooth. The
total is forecast from recent weeks and last year's seasonal trend. Each share is an exponentially
weighted mean of past weeks, with the half-life selected by backtesting.
"""

from collections import Counter
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    posexplode,
)

from tillhouse.analytics.purchases import get_as_of_date
from tillhouse.operators.joins import all_not_null
from tillhouse.runtime import checkpoint_with_metrics

HORIZON_WEEKS = 4
HALF_LIVES = (6, 18, 52)

_BACKTESTS = 3
_BASELINE_WEEKS = 5
_WEEKS_PER_YEAR = 52


def estimate_weekly_baseline(weekly_units: Counter) -> float:
    """Estimate total units per future week from past weekly totals, where week 0 is the latest.

    Medians keep a promotion week from skewing the level. Last year's seasonal ratio is damped by
    taking its square root, as it is a single observation.
    """
    n_weeks = max(weekly_units, default=0) + 1
    level = median(weekly_units[week] for week in range(min(_BASELINE_WEEKS, n_weeks)))
    before = median(
        weekly_units[_WEEKS_PER_YEAR + week] for week in range(_BASELINE_WEEKS)
    )
    after = median(
        weekly_units[_WEEKS_PER_YEAR - week] for week in range(1, HORIZON_WEEKS + 1)
    )
    return level * (after / before) ** 0.5 if before and after else float(level)


def _weighted_share(
    weekly_units: Counter, first_week: int, half_life: float, n_weeks: float = 1e9
) -> Column:
    """Aggregate a product's weighted share of units over `n_weeks` going back from `first_week`."""
    weighted_total = sum(
        units * 0.5 ** (week / half_life)
        for week, units in weekly_units.items()
        if first_week <= week < first_week + n_weeks
    )
    in_window = f"week >= {first_week} AND week < {first_week + n_weeks}"
    weighted_units = f"sum(if({in_window}, units * pow(0.5, week / {half_life}D), 0))"
    return expr(f"{weighted_units} / {float(weighted_total or 1)!r}D")


def _backtest_error(weekly_units: Counter, half_life: int) -> Column:
    """Sum the squared errors of a product's predicted share over the periods before the cutoff."""
    residuals = (
        _weighted_share(weekly_units, start + HORIZON_WEEKS, half_life)
        - _weighted_share(weekly_units, start, 1e9, HORIZON_WEEKS)
        for start in range(0, _BACKTESTS * HORIZON_WEEKS, HORIZON_WEEKS)
    )
    return sum((residual**2 for residual in residuals), lit(0.0))


def forecast_demand(facts: DataFrame, hold_out: bool = True) -> DataFrame:
    """Forecast units per product for each of the four weeks after the cutoff from earlier sales.

    With `hold_out`, the cutoff is four weeks before the as-of date and `actual_units` holds the
    observed sales. Otherwise the cutoff is the as-of date.
    """
    cutoff = date_sub(get_as_of_date(facts), 7 * HORIZON_WEEKS if hold_out else 0)
    weeks_back = floor((datediff(cutoff, "order_date") - 1) / 7)
    sales = (
        facts.filter(all_not_null("product_id", "order_date") & (col("quantity") > 0))
        .select("product_id", weeks_back.alias("week"), col("quantity").alias("units"))
        .filter(col("week") >= -HORIZON_WEEKS)
    )
    weekly_units = Counter(
        dict(sales.filter("week >= 0").groupBy("week").sum("units").collect())
    )

    actuals = (
        expr(f"sum(if(week = -{n}, units, 0))") for n in range(1, HORIZON_WEEKS + 1)
    )
    products, errors = checkpoint_with_metrics(
        sales.groupBy("product_id")
        .agg(
            F.max("week").alias("first_week"),
            array(*actuals).alias("actual"),
            *(
                _weighted_share(weekly_units, 0, half_life).alias(f"share_{half_life}")
                for half_life in HALF_LIVES
            ),
            *(
                _backtest_error(weekly_units, half_life).alias(f"error_{half_life}")
                for half_life in HALF_LIVES
            ),
        )
        .filter("first_week >= 0"),
        **{
            f"share_{half_life}": F.sum(f"error_{half_life}")
            for half_life in HALF_LIVES
        },
    )
    best_share_column = min(errors, key=lambda column: errors[column] or 0)
    return products.select(
        "*", posexplode("actual").alias("week", "actual_units")
    ).select(
        "product_id",
        (col("week") + 1).alias("week_no"),
        date_add(cutoff, col("week") * 7).alias("week_start"),
        "actual_units",
        (col(best_share_column) * estimate_weekly_baseline(weekly_units)).alias(
            "forecast_units"
        ),
    )
