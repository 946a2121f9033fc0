"""Regression models of fare and duration, trained on earlier years and
scored on a later one.

The model is Spark ML's linear regression solved from the normal
equations, which Spark accumulates in one distributed pass. The cost of
that pass grows with the square of the feature count, so only short code
lists (rate code, hour, month) are one-hot encoded; the two zone ids, a few
hundred values each, are encoded by the smoothed mean label of their zone
in the training rows (one grouped pass, joined back through a broadcast
bounded by the id domain). No sample of the data is taken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.scratch import ensure_checkpoint_dir


@dataclass(frozen=True)
class ModelSpec:
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    mean_encoded: tuple[str, ...] = ()
    train_years: tuple[int, int] = (2017, 2021)
    test_year: int = 2022
    smoothing: float = 20.0


FARE_MODEL = ModelSpec(
    label="fare_amount",
    numeric=("trip_distance", "trip_duration_in_minutes", "passenger_count", "is_weekend"),
    categorical=("rate_code_id", "hour"),
    mean_encoded=("pickup_location_id", "dropoff_location_id"),
)

DURATION_MODEL = ModelSpec(
    label="trip_duration_in_minutes",
    numeric=("trip_distance", "is_weekend"),
    categorical=("hour", "month", "rate_code_id"),
    mean_encoded=("pickup_location_id", "dropoff_location_id"),
)


def _prepare(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Features as doubles; a null category and negative codes share
    index 0. Rows without a usable label are
    left out."""
    cols = [F.col(spec.label).cast("double").alias("label")]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"n_{c}") for c in spec.numeric]
    cols += [
        F.when(F.col(c).isNull() | (F.col(c) < 0), F.lit(0.0)).otherwise(F.col(c).cast("double") + 1.0).alias(f"c_{c}")
        for c in spec.categorical
    ]
    cols += [F.col(c).alias(f"k_{c}") for c in spec.mean_encoded]
    return df.select(F.col("year"), *cols).where(F.col("label").isNotNull() & ~F.isnan("label"))


def mean_encodings(train: DataFrame, spec: ModelSpec, mean: float) -> dict[str, DataFrame]:
    """Per encoded id column, a table of id -> smoothed mean training label,
    (sum + m * mean) / (n + m). One grouped pass each; the tables hold one
    row per id and are checkpointed so that fitting and scoring reuse them."""
    ensure_checkpoint_dir(train.sparkSession)
    m = spec.smoothing
    tables = {}
    for c in spec.mean_encoded:
        key = f"k_{c}"
        stats = train.groupBy(key).agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
        table = stats.select(key, ((F.col("_s") + F.lit(m * mean)) / (F.col("_n") + F.lit(m))).alias(f"m_{c}"))
        # Ids are 16-bit integers, so a table has at most 65,536 rows and a null one.
        tables[c] = F.broadcast(table.checkpoint())
    return tables


def _mean_encode(data: DataFrame, tables: dict[str, DataFrame], mean: float) -> DataFrame:
    """Replace each ``k_<id>`` by its table value; ids unseen in training get the mean."""
    out = data
    for c, table in tables.items():
        out = out.join(table, f"k_{c}", "left").withColumn(
            f"m_{c}", F.coalesce(F.col(f"m_{c}"), F.lit(mean))
        ).drop(f"k_{c}")
    return out


def train_and_score(cleaned: DataFrame, spec: ModelSpec) -> DataFrame:
    """Fit on ``train_years``, score ``test_year``; one row of error metrics.

    Columns: train_rows, test_rows, rmse, mae, baseline_rmse (the test error
    of predicting the mean training label).
    """
    data = _prepare(cleaned, spec)
    lo, hi = spec.train_years
    # The fit reads the few columns it needs again for each pass: uncompressed,
    # the training rows take several times the space of the stored trips.
    train = data.where(F.col("year").between(lo, hi))
    test = data.where(F.col("year") == spec.test_year)

    summary = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    train_rows, mean = int(summary["n"]), summary["mean"]
    if train_rows == 0:
        return test.agg(
            F.lit(0).cast("bigint").alias("train_rows"),
            F.count(F.lit(1)).cast("bigint").alias("test_rows"),
            F.lit(None).cast("double").alias("rmse"),
            F.lit(None).cast("double").alias("mae"),
            F.lit(None).cast("double").alias("baseline_rmse"),
        )

    encoded = [f"e_{c}" for c in spec.categorical]
    features = [f"n_{c}" for c in spec.numeric] + encoded + [f"m_{c}" for c in spec.mean_encoded]
    stages = [
        OneHotEncoder(inputCols=[f"c_{c}" for c in spec.categorical], outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4, solver="normal"),
    ]
    tables = mean_encodings(train, spec, mean)
    model = Pipeline(stages=stages).fit(_mean_encode(train, tables, mean))
    scored = model.transform(_mean_encode(test, tables, mean))
    err = F.col("prediction") - F.col("label")
    return scored.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("baseline_rmse"),
    )
