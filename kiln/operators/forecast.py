"""Expected sales of each product over the next four weeks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import written

DAYS = 28
PERIODS = 12  # of DAYS each, before the forecast


def demand(sales: DataFrame, products: DataFrame, start: _dt.date, days: int = DAYS, periods: int = PERIODS) -> DataFrame:
    """Units of each product expected in the ``days`` from ``start`` on, next to those sold then and in the period before.

    ``sales`` has product_id, sold_at and quantity, ``products`` one row per product_id. A
    product's forecast is its mean over the last ``periods``, or since its first sale in them. The
    median product counts as one more period: it steadies products with a short history and
    gives those without any a small forecast. Only sales before ``start`` bear on it.
    """
    period = F.ceil(F.date_diff(F.lit(start), F.to_date("sold_at")) / days)  # 0 is the one to forecast, 1 the one before
    units = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("quantity"))), F.lit(0)).cast("long")
    known = sales.withColumn("period", period).where(F.col("period").between(0, periods)).groupBy("product_id").agg(
        units(F.col("period") > 0).alias("units"),
        F.max(F.when(F.col("period") > 0, F.col("period"))).alias("seen"),
        units(F.col("period") == 0).alias("actual_units"),
        units(F.col("period") == 1).alias("previous_units"),
    )
    sold = written(products.select("product_id").join(known, "product_id", "left"), "product-demand")
    typical = sold.agg(F.percentile_approx(F.col("units") / F.col("seen"), 0.5)).first()[0] or 0.0
    forecast = (F.coalesce("units", F.lit(0)) + typical) / (F.coalesce("seen", F.lit(periods)) + 1)
    return sold.select(
        "product_id", forecast.alias("forecast_units"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("actual_units", "previous_units")]
    )
