"""City-level aggregations of shop sales records for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.calendar import MONTH_NUMBERS, QUARTERS


def city_totals(records: DataFrame) -> DataFrame:
    """Sum ``sales`` by non-empty region and city; a null sum becomes 0."""
    return _filter_named_cities(records).groupBy("region", "city").agg(_total_sales())


def daily_city_totals(records: DataFrame) -> DataFrame:
    """Sum ``sales`` by region, date and city, excluding records with a null grouping key."""
    keys = ["region", "order_date", "city"]
    return records.dropna(subset=keys).groupBy(keys).agg(_total_sales())


def city_month_crosstab(records: DataFrame) -> DataFrame:
    """Sum ``sales`` by non-empty region, year and city, pivoting months into a struct per quarter.

    A month with no sales values is null. All twelve sums are computed in a single aggregation.
    """

    def month_total(month: str) -> Column:
        in_month = F.month("order_date") == MONTH_NUMBERS[month]
        return F.sum(F.when(in_month, F.col("sales"))).alias(month)

    return (
        _filter_named_cities(records)
        .filter(F.col("order_date").isNotNull())
        .groupBy("region", F.year("order_date").alias("sales_year"), "city")
        .agg(
            *(
                F.struct(*map(month_total, months)).alias(q)
                for q, months in QUARTERS.items()
            )
        )
    )


def _filter_named_cities(records: DataFrame) -> DataFrame:
    return records.filter((F.col("region") != "") & (F.col("city") != ""))


def _total_sales() -> Column:
    return F.zeroifnull(F.sum("sales")).alias("sales")
