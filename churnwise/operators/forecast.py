"""Forecast of monthly recurring revenue from the month-end series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)


def mrr_forecast(series: DataFrame, horizon: int = 6) -> DataFrame:
    """Linear-trend forecast of MRR for the next ``horizon`` months.

    An ordinary least-squares line is fitted to all month-end
    values (x = months since the series start); the residual standard deviation gives an approximate 95% band.  The fit is one aggregate over the
    monthly series; its two coefficients are the only values read back.
    """
    spark = series.sparkSession
    first = series.agg(F.min("month").alias("m0"), F.max("month").alias("m1")).first()
    if first["m0"] is None:
        return spark.createDataFrame([], "month date, mrr_forecast decimal(20,2), lower_mrr decimal(20,2), upper_mrr decimal(20,2), method string")
    x = F.months_between("month", F.lit(first["m0"])).cast("double")
    points = series.select(x.alias("x"), F.col("mrr").cast("double").alias("y"))
    s = points.agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
    ).first()
    n = s["n"]
    denom = n * s["sxx"] - s["sx"] ** 2
    slope = (n * s["sxy"] - s["sx"] * s["sy"]) / denom if denom else 0.0
    intercept = (s["sy"] - slope * s["sx"]) / n
    resid = points.agg(F.sum(F.pow(F.col("y") - (F.lit(intercept) + F.lit(slope) * F.col("x")), 2)).alias("r")).first()["r"]
    sd = (resid / (n - 2)) ** 0.5 if n > 2 else 0.0
    last_x = (first["m1"].year - first["m0"].year) * 12 + first["m1"].month - first["m0"].month
    steps = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("h"))
    fx = F.lit(intercept) + F.lit(slope) * (F.lit(float(last_x)) + F.col("h").cast("double"))
    return steps.select(
        F.add_months(F.lit(first["m1"]), F.col("h")).alias("month"),
        F.round(fx, 2).cast(MONEY).alias("mrr_forecast"),
        F.round(fx - F.lit(1.96 * sd), 2).cast(MONEY).alias("lower_mrr"),
        F.round(fx + F.lit(1.96 * sd), 2).cast(MONEY).alias("upper_mrr"),
        F.lit("linear_trend").alias("method"),
    )
