"""Job registry. Every public function defined in a job module is registered under its name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.jobs import (
    audience,
    estimates,
    network,
    nightly,
    payers,
    popularity,
    predictions,
    quality,
    streams,
    turnover,
    upkeep,
)

_JOB_MODULES = (
    nightly,
    upkeep,
    quality,
    turnover,
    popularity,
    audience,
    payers,
    network,
    estimates,
    streams,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
