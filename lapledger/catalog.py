"""Discovery of the library's jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lapledger import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs: its public functions whose first parameters are ``spark, source``."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
