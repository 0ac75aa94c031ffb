"""Registry of reports and streaming jobs, keyed by name.

A report is a public function in a ``plans`` module; a job is a ``run_*`` function in a ``streaming`` module.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from streamlens import streaming
from streamlens.plans import health, logs, models, posts, sessions, streams


def _public_functions(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _discover_jobs() -> dict[str, Callable]:
    modules = pkgutil.iter_modules(streaming.__path__, prefix=f"{streaming.__name__}.")
    functions = _public_functions(import_module(module.name) for module in modules)
    return {
        name.removeprefix("run_"): job
        for name, job in functions.items()
        if name.startswith("run_")
    }


REPORTS = _public_functions([logs, health, sessions, posts, models, streams])
JOBS = _discover_jobs()
