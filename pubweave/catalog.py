"""Batch job discovery and settings parsing."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from pubweave import plans

JobFunction = Callable[..., DataFrame]

_SETTING_TYPES = (int, datetime)


def discover_jobs() -> dict[str, JobFunction]:
    """Find public functions in :mod:`pubweave.plans` that take ``(spark, data_dir, ...)``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                not name.startswith("_")
                and _is_job(member)
                and member.__module__ == module_info.name
            ):
                jobs[name] = member
    return jobs


def get_job_settings(job: JobFunction) -> dict[str, int | datetime]:
    """Return a job's configurable integer and datetime parameters with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, _SETTING_TYPES)
    }


def parse_settings(
    job: JobFunction, assignments: Iterable[str]
) -> dict[str, int | datetime]:
    """Parse ``name=value`` strings into job settings. Dates are ISO 8601 and default to UTC."""
    defaults, overrides = get_job_settings(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {list(defaults)}"
            )
        if isinstance(defaults[name], datetime):
            timestamp = datetime.fromisoformat(raw_value)
            overrides[name] = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        else:
            overrides[name] = int(raw_value)
    return overrides


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
