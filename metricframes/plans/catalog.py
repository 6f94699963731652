"""Catalog of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from metricframes.plans import (
    analyses,
    intake,
    learning,
    replays,
    reporting,
    shipping,
    summaries,
    upkeep,
)

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in (
            reporting,
            summaries,
            intake,
            shipping,
            upkeep,
            replays,
            analyses,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
