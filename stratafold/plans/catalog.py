"""Registry of queries that can be run by name, grouped by topic."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stratafold.plans import (
    calibration,
    curves,
    decisions,
    features,
    folds,
    ingest,
    quality,
    runs,
    sampling,
    training,
)

Query = Callable[..., DataFrame]

_TRIP_TOPICS = (ingest, quality, sampling, features, folds, training)
_LOGGED_RUN_TOPICS = (decisions, curves, calibration, runs)
TOPICS = (*_TRIP_TOPICS, *_LOGGED_RUN_TOPICS)


def get_topic_queries(topic: ModuleType) -> dict[str, Query]:
    """Return a module's public functions that require exactly ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
        and _get_required_parameters(member) == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }


def _get_required_parameters(function: Query) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
