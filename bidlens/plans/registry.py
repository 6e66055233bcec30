"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidlens.plans import (
    archive,
    auctions,
    bidders,
    capture,
    discovery,
    items,
    models,
    monitoring,
    network,
    quality,
    refresh,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    discovery,
    capture,
    archive,
    quality,
    refresh,
    auctions,
    items,
    bidders,
    network,
    models,
    monitoring,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
