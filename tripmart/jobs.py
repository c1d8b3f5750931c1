"""Job registry. A job is a function that takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tripmart.analytics import queries as analytics
from tripmart.models import queries as models
from tripmart.plans import (
    compaction,
    corrections,
    file_loads,
    full_run,
    increments,
    layers,
    operational,
    reporting,
    resumable_load,
    steps,
    trip_loads,
    zone_history,
    zone_loads,
    zone_releases,
)
from tripmart.quality import queries as quality
from tripmart.streaming import queries as streaming

_MODULES = (
    full_run,
    trip_loads,
    corrections,
    resumable_load,
    zone_loads,
    zone_releases,
    zone_history,
    reporting,
    operational,
    increments,
    quality,
    analytics,
    models,
    streaming,
    steps,
)


def discover_jobs(
    modules: Iterable[ModuleType], dir_param_name: str
) -> dict[str, Callable[..., DataFrame]]:
    """Collect public functions defined in `modules` whose first parameters are `spark` and the given name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        == ["spark", dir_param_name]
    }


# Jobs grouped by source: a directory of input tables, a landing directory of published files, or lake tables only.
JOBS = discover_jobs(_MODULES, "data_dir")
FILE_JOBS = discover_jobs([file_loads], "landing_dir")
LAKE_JOBS = discover_jobs([layers, compaction], "lake_dir")
ALL_JOBS = FILE_JOBS | LAKE_JOBS | JOBS
