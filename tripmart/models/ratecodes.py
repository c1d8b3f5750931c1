"""Imputation of missing rate codes in raw trips."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint

from tripmart.functions.numbers import clamp
from tripmart.functions.trips import RATES, trip_duration
from tripmart.schemas import TRIP_TIME_COLUMNS
from tripmart.workspace import materialize_with_metric

_MISSING_SENTINEL = -1
_MAX_FEATURE_VALUE = 1e9


def predict_ratecodes(training_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_ratecodeid` to raw `trips`, using a model fitted on raw `training_trips` with valid rate codes.

    A decision tree fits well because rates are defined by rules, such as a flat fare, a waived tax or a fixed destination.
    """
    features = _feature_columns()
    label = col("ratecodeid").cast("double").alias("label")
    examples, count = materialize_with_metric(
        training_trips.select(label, *features), F.count("*")
    )
    if not count:
        return trips.withColumn("predicted_ratecodeid", lit(min(RATES)))
    assembler = VectorAssembler(inputCols=examples.columns[1:], outputCol="features")
    tree = DecisionTreeClassifier(
        maxDepth=8, maxBins=128, minInstancesPerNode=2, impurity="entropy", seed=0
    )
    scored = (
        Pipeline(stages=[assembler, tree])
        .fit(examples)
        .transform(trips.select("*", *features))
    )
    return scored.select(
        *trips.columns, col("prediction").cast("int").alias("predicted_ratecodeid")
    )


def _feature_columns() -> list[Column]:
    """Build features from absolute values so refunds match their charges. Omit columns that go missing with the rate code."""
    fare = F.abs("fare_amount")
    miles = F.abs("trip_distance")
    minutes = F.abs(trip_duration(*TRIP_TIME_COLUMNS))
    features = {
        "fare": fare,
        "fare_cents": rint(fare * 100) % 100,
        "fare_per_effort": fare / (2 + miles + minutes / 4),
        "miles": miles,
        "minutes": minutes,
        "tax": F.abs("mta_tax"),
        "tolls": F.abs("tolls_amount"),
        "pickup": col("pulocationid"),
        "dropoff": col("dolocationid"),
    }
    return [
        clamp(column, _MISSING_SENTINEL, _MAX_FEATURE_VALUE).alias(f"feature_{name}")
        for name, column in features.items()
    ]
