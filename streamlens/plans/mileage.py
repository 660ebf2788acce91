"""Estimates of the miles per gallon of cars from their other columns."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.plans.cars import cars

_FOLDS = 3
_NUMBERS = ["Cylinders", "Displacement", "Horsepower", "Weight_in_lbs", "Acceleration", "model_year"]
_ORIGINS = ["usa", "europe", "japan"]


def _known(number: Column) -> Column:
    """The number, or NULL if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number.cast("double"))


def _features(rows: DataFrame) -> dict[str, Column]:
    """Numbers without their outermost hundredths, the median where one is missing, and marks of what is missing."""
    quantiles = rows.agg(*(F.percentile_approx(c, [0.01, 0.5, 0.99]).alias(c) for c in _NUMBERS)).first()
    found = {}
    for name in _NUMBERS:
        low, middle, high = quantiles[name] or (0.0, 0.0, 0.0)
        found[name] = F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), name)), F.lit(middle))
        found[f"no_{name}"] = F.col(name).isNull().cast("double")
    for origin in _ORIGINS:
        found[f"from_{origin}"] = F.coalesce((F.lower("Origin") == origin).cast("double"), F.lit(0.0))
    return found


def estimate_mileage(rows: DataFrame) -> DataFrame:
    """Each record's ``Miles_per_Gallon`` and an ``estimate`` of it from the record's other columns.

    Records are dealt into folds by ``rec_id``. Each fold is estimated by a linear model of the known values
    of the others, so a record's own value has no part in its estimate. Without known values elsewhere the
    estimate is NULL.
    """
    year = F.regexp_extract("Year", r"^\d{4}", 0).try_cast("double")
    cleaned = rows.withColumn("model_year", year).select(
        "rec_id", "Miles_per_Gallon", "Origin", _known(F.col("Miles_per_Gallon")).alias("known"),
        F.pmod(F.xxhash64("rec_id"), F.lit(_FOLDS)).alias("fold"), *(_known(F.col(c)).alias(c) for c in _NUMBERS),
    )
    features = _features(cleaned)
    ready = cleaned.select("rec_id", "Miles_per_Gallon", "known", "fold", *(c.alias(f"x_{n}") for n, c in features.items()))
    columns = [f"x_{name}" for name in features]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    estimate = F.lit(None).cast("double")
    for fold in range(_FOLDS):
        others = ready.filter((F.col("fold") != fold) & F.col("known").isNotNull())
        # Values far outside the rest would bend the line for all.
        bounds = others.agg(F.percentile_approx("known", [0.01, 0.99])).first()[0]
        if not bounds:
            continue
        label = F.greatest(F.lit(bounds[0]), F.least(F.lit(bounds[1]), "known"))
        model = LinearRegression(labelCol="label", regParam=1e-3).fit(assembler.transform(others.withColumn("label", label)))
        line = F.lit(float(model.intercept))
        for name, weight in zip(columns, model.coefficients, strict=True):
            line = line + F.col(name) * float(weight)
        estimate = F.when(F.col("fold") == fold, line).otherwise(estimate)
    return ready.select("rec_id", "Miles_per_Gallon", estimate.alias("estimate"))


def car_mileage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every car record with its miles per gallon as the other columns suggest."""
    return estimate_mileage(cars(spark, data_dir))
