"""Job registry: look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patronage.plans import (
    allowances,
    audits,
    benefits,
    campaigns,
    cohorts,
    customers,
    drilldowns,
    estimates,
    live,
    loads,
    predictions,
    rfm,
    tiers,
)

Job = Callable[..., DataFrame]

AREAS = (
    cohorts,
    drilldowns,
    rfm,
    tiers,
    benefits,
    campaigns,
    allowances,
    customers,
    audits,
    loads,
    live,
    estimates,
    predictions,
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order.

    A job is a public function defined in one of the :data:`AREAS` modules.
    """
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
