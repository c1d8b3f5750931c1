"""Trip-level models for duration, upfront fare and tip probability.

All three are L2-regularized linear models on hashed features. Feature hashing needs no zone vocabulary, so null and
unseen ids need no special handling and the model size is fixed. Training and scoring both run entirely in the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    size,
    stddev_pop,
    weekday,
    when,
)

from tripmart.functions.numbers import clamp
from tripmart.functions.times import hour_of_day, utc_date
from tripmart.functions.trips import RATES
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.workspace import materialize_with_metric

HASH_WIDTH = 2**16

# Spark requires `maxIter`. Use the largest int so that only the convergence tolerance stops training.
_NO_ITERATION_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class MeterLimits:
    """Upper limits above which readings are treated as meter errors.

    Out-of-range duration and fare targets are excluded from training. For features, the duration model treats an
    out-of-range distance as unmetered, and the tip model clamps distance and fare. Predictions are not capped.
    """

    miles: float = 100
    minutes: float = 180
    fare: float = 500


@dataclass(frozen=True, eq=False)
class Predictor:
    """A model's target and features. String features are categorical; numeric ones must be bounded and near unit scale.

    `target` is either a boolean for classification, or a regression target that is valid up to `learn_up_to`. Regression
    targets are log-transformed, which makes errors relative and dampens outliers. `caution` is the regularization
    strength: roughly the number of examples at which a category's coefficient is shrunk by half.

    Set `pooled` for a regression whose features have bounded cardinality. Trips with identical features are then
    pre-aggregated, which preserves the loss and keeps the cost of each iteration from growing with the trip count.
    """

    target: Column
    features: Mapping[str, Column]
    caution: float
    learn_up_to: float | None = None
    pooled: bool = False

    def fit(
        self, trips: DataFrame, hash_width: int = HASH_WIDTH, tolerance: float = 1e-6
    ) -> PipelineModel:
        """Train on the trips with a valid target until the relative improvement in loss is below `tolerance`.

        `hash_width` is the number of hash buckets and should be several times the number of categories. If there are no
        valid trips, the model has no stages and `score` returns a constant default.
        """
        if self.learn_up_to is None:
            label = self.target.cast("double")
            estimator = LogisticRegression(family="binomial")
        else:
            trips = trips.filter((self.target > 0) & (self.target <= self.learn_up_to))
            label = log(self.target)
            estimator = LinearRegression(solver="l-bfgs")
        examples = trips.select(label.alias("label"), *self._columns())
        hasher = FeatureHasher(
            numFeatures=hash_width, inputCols=examples.columns[1:], outputCol="features"
        )
        examples, count_expr = (
            (_aggregate_examples(examples), F.sum("weight"))
            if self.pooled
            else (examples, F.count("*"))
        )
        examples, count = materialize_with_metric(examples, count_expr)
        if not count:
            return PipelineModel([])
        estimator.setParams(
            maxIter=_NO_ITERATION_LIMIT, tol=tolerance, regParam=self.caution / count
        )
        if self.pooled:
            estimator.setParams(
                weightCol="weight",
                regParam=estimator.getRegParam()
                * _stddev_inflation_factor(examples, count),
            )
        return Pipeline(stages=[hasher, estimator.setStandardization(False)]).fit(
            examples
        )

    def score(
        self, model: PipelineModel, trips: DataFrame, output_column: str
    ) -> DataFrame:
        """Add the prediction as `output_column`. It is non-negative, and finite because all features are bounded."""
        if not model.stages:
            prediction = lit(0.5 if self.learn_up_to is None else 0.0)
        else:
            prediction = (
                vector_to_array("probability")[1]
                if self.learn_up_to is None
                else exp("prediction")
            )
        return model.transform(trips.select("*", *self._columns())).select(
            *trips.columns, prediction.alias(output_column)
        )

    def _columns(self) -> list[Column]:
        return [
            column.alias(f"feature_{name}") for name, column in self.features.items()
        ]


def duration_predictor(limits: MeterLimits = MeterLimits()) -> Predictor:
    """Build a predictor of duration in minutes from metered distance, time of week, and pickup and dropoff zones."""
    is_metered = (col("trip_distance") > 0) & (col("trip_distance") <= limits.miles)
    log_distance = when(is_metered, log1p("trip_distance") - 1).otherwise(0.0)
    features = {
        "length": log_distance,
        "length_squared": log_distance * log_distance,
        "unmetered": (~is_metered).cast("double"),
        "time": _time_of_week(),
        "pickup": _feature_cross("pickup_location_id"),
        "dropoff": _feature_cross("dropoff_location_id"),
    }
    return Predictor(
        col("trip_duration"), features, caution=3, learn_up_to=limits.minutes
    )


def fare_predictor(limits: MeterLimits = MeterLimits()) -> Predictor:
    """Build a fare predictor from features known before the trip. The input must have a `straight_miles` column.

    Some rates are flat and others metered, so every feature is crossed with the rate code. The straight-line distance
    between zones is a proxy for trip distance, and a per-route coefficient corrects it on high-volume routes.
    """
    has_distance = isnotnull("straight_miles")
    log_distance = log1p("straight_miles") - 1
    features = {
        **{
            f"length_{code}": when(col("ratecode") == rate, log_distance)
            for code, rate in RATES.items()
        },
        "kind": _feature_cross(
            "ratecode", has_distance, expr("pickup_location_id = dropoff_location_id")
        ),
        "time": _feature_cross("ratecode", _time_of_week()),
        "pickup": _feature_cross("ratecode", has_distance, "pickup_location_id"),
        "dropoff": _feature_cross("ratecode", has_distance, "dropoff_location_id"),
        "route": _feature_cross(
            "ratecode", least(*ROUTE_COLUMNS), greatest(*ROUTE_COLUMNS)
        ),
    }
    return Predictor(
        col("fare_amount"), features, caution=3, learn_up_to=limits.fare, pooled=True
    )


def tip_predictor(limits: MeterLimits = MeterLimits()) -> Predictor:
    """Build a classifier for whether a trip is tipped. The features exclude the tip and total amounts."""
    features = {
        "length": log1p(clamp(col("trip_distance"), 0, limits.miles)) - 1,
        "fare": log1p(clamp(col("fare_amount"), 0, limits.fare)) - 3,
        "free_ride": (col("fare_amount") == 0).cast("double"),
        "hour": _feature_cross(hour_of_day("pickup_datetime")),
        **{
            name: _feature_cross(name)
            for name in (
                *ROUTE_COLUMNS,
                "vendor",
                "ratecode",
                "extra",
                "congestion_surcharge",
            )
        },
    }
    return Predictor(col("tip_amount") > 0, features, caution=6)


def _aggregate_examples(examples: DataFrame) -> DataFrame:
    """Reduce each feature combination to at most two rows, preserving its count (as `weight`), label mean and variance."""
    feature_names = examples.columns[1:]
    moments = (
        F.count("*").alias("size"),
        avg("label").alias("mean"),
        stddev_pop("label").alias("spread"),
    )
    labels = expr("array_distinct(array(mean - spread, mean + spread))")
    groups = (
        examples.groupBy(*feature_names)
        .agg(*moments)
        .withColumn("weight", col("size") / size(labels))
    )
    return groups.select(explode(labels).alias("label"), "weight", *feature_names)


def _stddev_inflation_factor(weighted_examples: DataFrame, count: float) -> float:
    """Return the factor by which row weights inflate Spark's label standard deviation, which it divides the penalty by."""
    degrees_of_freedom = (
        count - weighted_examples.agg(F.sum(col("weight") ** 2)).first()[0] / count
    )
    return ((count - 1) / degrees_of_freedom) ** 0.5 if degrees_of_freedom > 0 else 1.0


def _feature_cross(*columns: Column | str) -> Column:
    return concat_ws("|", *columns)


def _time_of_week() -> Column:
    return _feature_cross(
        weekday(utc_date("pickup_datetime")) >= 5, hour_of_day("pickup_datetime")
    )
