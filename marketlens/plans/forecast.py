"""Forecasts of monthly orders per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import year_month
from marketlens.operators.joins import join_small
from marketlens.plans.sales import category_monthly_totals

#: How fast old months lose weight, of which the best so far is used: 0 is the plain mean, 1 the last month alone.
FADING = (0.0, 0.03, 0.06, 0.12, 0.25, 0.5, 1.0)


def _forecasts(daily: str) -> F.Column:
    """For the array column ``daily`` of orders a day by month: the forecast for each of its months and the one after, each
    the mean of the months before with weights that fade by ``fade`` a month (0 without earlier months)."""
    level = "if(acc.weight > 0, acc.total / acc.weight, 0D)"
    return F.expr(
        f"aggregate({daily}, named_struct('total', 0D, 'weight', 0D, 'seen', cast(array() as array<double>)),"
        f" (acc, x) -> named_struct('total', acc.total * (1 - fade) + x, 'weight', acc.weight * (1 - fade) + 1,"
        f" 'seen', array_append(acc.seen, {level})), acc -> array_append(acc.seen, {level}))"
    )


def category_order_forecast(transactions: DataFrame, category: DataFrame, n: int = 6) -> DataFrame:
    """Orders per category for the last ``n`` months and the one to come, each forecast from earlier months only.

    Returns category_id, year_month, actual (null for the month to come) and forecast. Orders a day are smoothed
    exponentially, so months of different length compare. How fast old months fade is chosen anew for every month: the
    factor whose forecasts of all earlier months, over all categories, had the smallest squared error. The work after the
    monthly totals grows with categories and months, not with orders.
    """
    first, last = transactions.agg(*(F.trunc(x("created_at"), "month") for x in (F.min, F.max))).first()
    first, last = (F.lit(x).cast("date") for x in (first, last))
    months = F.sequence(F.least(first, F.add_months(last, 1 - n)), last, F.expr("interval 1 month")).alias("months")
    totals = category_monthly_totals(transactions, category).where("year_month is not null")
    totals = totals.select("category_id", F.to_date(F.concat("year_month", F.lit("-01"))).alias("month"), F.col("total_sells").alias("orders"))
    totals = totals.groupBy("category_id", "month").agg(F.max("orders").alias("orders"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "orders"))).alias("by_month")
    series = totals.groupBy("category_id").agg(by_month).select("category_id", "by_month", months)
    series = series.withColumn("orders", F.expr("transform(months, m -> coalesce(by_month[m], 0))"))
    series = series.withColumn("daily", F.expr("transform(months, (m, i) -> orders[i] / day(last_day(m)))"))

    tried = series.withColumn("fade", F.explode(F.array(*map(F.lit, FADING)))).withColumn("level", _forecasts("daily"))
    monthly = tried.select("category_id", "fade", "months", "orders", F.posexplode("level").alias("at", "level"))
    monthly = monthly.withColumn("month", F.expr("add_months(months[0], at)"))
    monthly = monthly.select(
        "category_id", "fade", "month", F.expr("get(orders, at)").alias("actual"),
        (F.col("level") * F.day(F.last_day("month"))).alias("forecast"), (F.size("months") - F.col("at")).alias("left"),
    )
    # The squared error of every factor over the months before each month: one row for each factor and month.
    error = monthly.groupBy("fade", "month").agg(F.sum((F.col("forecast") - F.col("actual")) ** 2).alias("error"))
    before = Window.partitionBy("fade").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    error = error.withColumn("error", F.coalesce(F.sum("error").over(before), F.lit(0.0)))
    best = error.groupBy("month").agg(F.min(F.struct("error", "fade"))["fade"].alias("fade"))
    found = join_small(monthly.where(F.col("left") <= n), best, ["month", "fade"])
    return found.select("category_id", year_month("month").alias("year_month"), F.col("actual").cast("long").alias("actual"), "forecast")
