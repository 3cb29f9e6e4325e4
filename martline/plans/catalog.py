"""Discovery of built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from martline import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the topic packages' modules, keyed by name."""
    jobs = {}
    for info in walk_packages(plans.__path__, f"{plans.__name__}."):
        module = import_module(info.name)
        if module.__package__ != plans.__name__:
            functions = inspect.getmembers(module, inspect.isfunction)
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == info.name and name[0] != "_"
            }
    return jobs
