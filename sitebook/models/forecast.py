"""Forecast monthly openings per department one year ahead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    lit,
    make_date,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from sitebook.plans.sites import select_sites
from sitebook.storage import materialize

_MONTHS = range(1, 13)

# Yearly exponential decay factors. Department levels drift, while seasonality is nearly stable.
_LEVEL_DECAY = 0.7
_SEASON_DECAY = 0.9

# Annual growth is measured over this many years and clamped to these bounds.
_GROWTH_YEARS = 4
_GROWTH_BOUNDS = (0.5, 1.5)


def forecast_monthly_openings(establishments: DataFrame, year: int) -> DataFrame:
    """Forecast openings per department for each month of ``year``, using earlier years only.

    A single department-month is too noisy to extrapolate, so the forecast is the product of
    three pooled estimates: last year's national total adjusted for recent growth, the
    department's share and the month's share. The output includes actual and prior-year
    openings, so a past year can be used as a backtest.
    """
    history = _build_monthly_history(establishments, year)

    def sum_openings(condition: Column) -> Column:
        return F.sum(when(condition, col("openings")).otherwise(0))

    years_back = col("years_back")

    def sum_with_decay(decay: float) -> Column:
        return F.sum(
            when(
                years_back >= 1, col("openings") * F.pow(lit(decay), years_back)
            ).otherwise(0)
        )

    measures = {
        "actual_openings": sum_openings(years_back == 0),
        "last_year_openings": sum_openings(years_back == 1),
        "recent": sum_openings(years_back.between(1, _GROWTH_YEARS)),
        "year_earlier": sum_openings(years_back.between(2, _GROWTH_YEARS + 1)),
        "level": sum_with_decay(_LEVEL_DECAY),
        "season": sum_with_decay(_SEASON_DECAY),
    }
    aggregates = (measure.alias(name) for name, measure in measures.items())
    department_months = materialize(
        history.groupBy("department", "month").agg(*aggregates)
    )
    monthly_totals = (
        department_months.groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .collect()
    )
    totals = {name: sum(row[name] for row in monthly_totals) for name in measures}
    seasonal_weights = {row.month: row.season for row in monthly_totals}

    min_growth, max_growth = _GROWTH_BOUNDS
    growth = (
        totals["recent"] / totals["year_earlier"] if totals["year_earlier"] else 1.0
    )
    national_forecast = totals["last_year_openings"] * min(
        max(growth, min_growth), max_growth
    )
    level = F.sum("level").over(Window.partitionBy("department"))
    seasonality = element_at(
        lit([seasonal_weights.get(month, 0.0) for month in _MONTHS]), col("month")
    )
    share = try_divide(level * seasonality, lit(totals["level"] * totals["season"]))
    return department_months.select(
        "department",
        make_date(lit(year), "month", lit(1)).alias("month_start"),
        "actual_openings",
        "last_year_openings",
        zeroifnull(national_forecast * share).alias("forecast_openings"),
    )


def _build_monthly_history(establishments: DataFrame, year: int) -> DataFrame:
    """Count ``openings`` by department, ``years_back`` and ``month``, zero-filling empty months."""
    years_back = year - F.year("created")
    monthly_counts = [count_if(F.month("created") == month) for month in _MONTHS]
    return (
        select_sites(establishments, "department", "created")
        .dropna(subset="department")
        .groupBy("department", when(years_back >= 0, years_back).alias("years_back"))
        .agg(array(*monthly_counts).alias("by_month"))
        .select(
            "department",
            "years_back",
            posexplode("by_month").alias("position", "openings"),
        )
        .withColumn("month", col("position") + 1)
    )
