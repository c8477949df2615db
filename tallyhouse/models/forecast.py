"""Daily revenue forecasts: a country's recent level multiplied by weekday and seasonal factors.

Most countries have too few sales to estimate their own seasonality, so both factors are estimated
from data pooled across all countries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.reports.revenue import daily_revenue
from tallyhouse.sources.folders import Report
from tallyhouse.workspace import checkpoint

_LEVEL_DAYS = 28
# 52 weeks, so that the same day of last year falls on the same weekday.
_YEAR_DAYS = 364
# Last year's change is a single noisy observation, so it is clipped and damped.
_SEASON_BOUNDS = (0.5, 2.0)
_SEASONALITY_WEIGHT = 0.5


def forecast_revenue(daily: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days of revenue from ``cutoff`` for each country with earlier sales.

    ``daily`` is the output of ``daily_revenue``; rows dated on or after ``cutoff`` are ignored.
    Also returns ``level``, the mean of the last four weeks, as the baseline forecast.
    """
    history = daily.filter(F.col("invoice_day") < cutoff)
    age = F.datediff(F.lit(cutoff), "invoice_day")

    def mean_per_day(condition: Column, day_count: float) -> Column:
        return (
            coalesce_zero(F.sum(F.when(condition, F.col("revenue")))).cast("double")
            / day_count
        )

    def weekday_factor(weekday: int) -> Column:
        in_past_year = age <= _YEAR_DAYS
        weekday_mean = mean_per_day(
            in_past_year & (F.weekday("invoice_day") == weekday), _YEAR_DAYS / 7
        )
        return _ratio_to_baseline(weekday_mean, mean_per_day(in_past_year, _YEAR_DAYS))

    seasonal_ratio = _ratio_to_baseline(
        mean_per_day(age.between(_YEAR_DAYS - days + 1, _YEAR_DAYS), days),
        mean_per_day(
            age.between(_YEAR_DAYS + 1, _YEAR_DAYS + _LEVEL_DAYS), _LEVEL_DAYS
        ),
    )
    lower, upper = map(F.lit, _SEASON_BOUNDS)
    seasonal_factor = F.pow(
        F.least(F.greatest(seasonal_ratio, lower), upper), _SEASONALITY_WEIGHT
    )
    factors = history.agg(
        F.array(*(weekday_factor(weekday) * seasonal_factor for weekday in range(7)))
    )

    horizon = F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days - 1)))
    factor = F.get(factors.scalar(), F.weekday("invoice_day"))
    return (
        history.groupBy("country")
        .agg(mean_per_day(age <= _LEVEL_DAYS, _LEVEL_DAYS).alias("level"))
        .withColumn("invoice_day", F.explode(horizon))
        .withColumn("forecast_revenue", F.col("level") * factor)
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the MAE of the daily totals for the forecast and the flat baseline."""
    daily_errors = forecasts.groupBy("invoice_day").agg(
        F.sum(F.col("forecast_revenue") - F.col("actual_revenue")).alias("miss"),
        F.sum(F.col("level") - F.col("actual_revenue")).alias("flat_miss"),
    )
    return daily_errors.agg(
        F.avg(F.abs("miss")).alias("mean_absolute_error"),
        F.avg(F.abs("flat_miss")).alias("flat_forecast_error"),
    )


def backtest_forecast(
    invoices: DataFrame, cutoff: date, report: Report, days: int = 28
) -> DataFrame:
    """Compare forecasts with actual revenue and publish ``forecasts`` and ``quality`` tables."""
    daily = checkpoint(daily_revenue(invoices))
    with_actuals = (
        forecast_revenue(daily, cutoff, days)
        .join(daily, ["country", "invoice_day"], "left")
        .withColumn("actual_revenue", coalesce_zero("revenue"))
    )
    forecasts = with_actuals.select(
        "country", "invoice_day", "actual_revenue", "forecast_revenue"
    )
    report.publish({"forecasts": forecasts, "quality": forecast_error(with_actuals)})
    return report.read("forecasts")


def _ratio_to_baseline(value: Column, baseline: Column) -> Column:
    """Return ``value / baseline``, or 1 if the baseline is null or not positive."""
    return F.when(baseline > 0, F.try_divide(value, baseline)).otherwise(1.0)
