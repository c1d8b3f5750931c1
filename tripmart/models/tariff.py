"""Estimate the meter tariff from observed fares using linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from tripmart.functions.numbers import is_finite
from tripmart.functions.trips import STANDARD_RATE
from tripmart.models.predictors import MeterLimits

# Distance and duration are treated as collinear when 1 - r^2 between them is at or below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_monthly_tariffs(facts: DataFrame) -> DataFrame:
    """Fit `fare = base_fare + per_mile * distance + per_minute * duration` for each month by least squares.

    Only standard-rate trips with a plausible distance and duration are used. The closed-form solution is computed
    from monthly means and covariances in a single pass. Coefficients are null when the solution is not unique.
    """
    miles = col("trip_distance")
    minutes = col("trip_duration")
    fare = col("fare_amount")
    has_valid_distance = (miles > 0) & (miles <= MeterLimits.miles)
    is_plausible = (
        is_finite(fare)
        & has_valid_distance
        & (minutes > 0)
        & (minutes <= MeterLimits.minutes)
    )

    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    divisor = when(
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes, determinant
    )
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    residual_variance = (
        var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        facts.filter((col("ratecode") == STANDARD_RATE) & is_plausible)
        .groupBy("month")
        .agg(
            count("*").alias("trips"),
            (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(F.abs(residual_variance)).alias("rmse"),
        )
    )
