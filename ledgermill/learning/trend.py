"""Linear trends and seasonal forecasts for monthly budgets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    median,
    when,
)

from ledgermill.analysis.reports import profit_center_months
from ledgermill.functions.dates import month_index
from ledgermill.operators.gold import compute_monthly_area_totals
from ledgermill.schema import BUSINESS_AREA, COMPANY, MONTH, PHASE, PROFIT_CENTER

# Number of most recent training months used to estimate a series' year-on-year change.
_RECENT_MONTHS = 6


def fit_trends(ledger_df: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares line to the monthly totals of each company, profit centre and phase.

    Time is measured in calendar months from the start of the series, so missing months still count.
    """
    series_key = (COMPANY, PROFIT_CENTER, PHASE)
    trends_df = (
        profit_center_months(ledger_df)
        .withColumn("x", month_index(MONTH))
        .groupBy(*series_key)
        .agg(
            F.min(MONTH).alias("first_month"),
            count("*").alias("nb_months"),
            expr(
                "if(min(total_value) = max(total_value), 0, regr_slope(total_value, x)) AS slope_per_month"
            ),
            avg("total_value").alias("level"),
            expr("min(x) - avg(x) AS to_first"),
            expr("max(x) + 1 - avg(x) AS to_next"),
        )
    )
    return trends_df.filter(col("nb_months") >= min_months).selectExpr(
        *series_key,
        "first_month",
        "nb_months",
        "slope_per_month",
        "level + slope_per_month * to_first AS intercept",
        "level + slope_per_month * to_next AS next_month_value",
    )


def backtest_forecast(
    ledger_df: DataFrame, test_months: int = 6, min_training_months: int = 18
) -> DataFrame:
    """Forecast the ledger's last ``test_months`` for each company and business area from the preceding months.

    Budgets repeat their phasing each year and shift in level when lines are added. The forecast is therefore
    the same month of the prior year plus the median year-on-year change of the most recent training months.
    The median is used because one mistyped amount can dominate a total. If the prior-year month is missing,
    the forecast falls back to the median of all training months. ``total_value`` is the actual ledger total.
    """
    last_month = ledger_df.agg(month_index(F.max(MONTH))).scalar()
    series_window = Window.partitionBy(COMPANY, BUSINESS_AREA)
    prior_year_window = series_window.orderBy("x").rangeBetween(-12, -12)
    recency_window = series_window.orderBy(desc("x"))
    monthly_df = (
        compute_monthly_area_totals(ledger_df)
        .withColumn("x", month_index(MONTH))
        .withColumn(
            "known", when(col("x") <= last_month - test_months, col("total_value"))
        )
        .withColumn("last_year", F.max("known").over(prior_year_window))
        .withColumn("change", expr("known - last_year"))
        .withColumn(
            "recent_change",
            when(count("change").over(recency_window) <= _RECENT_MONTHS, col("change")),
        )
    )
    seasonal_forecast = col("last_year") + coalesce(
        median("recent_change").over(series_window), lit(0.0)
    )
    forecasts_df = monthly_df.withColumns(
        {
            "forecast_value": coalesce(
                seasonal_forecast, median("known").over(series_window)
            ),
            "training_months": count("known").over(series_window),
        }
    )
    test_df = forecasts_df.filter(
        isnull("known") & (col("training_months") >= min_training_months)
    )
    return test_df.select(
        COMPANY, BUSINESS_AREA, MONTH, "total_value", "forecast_value"
    )
