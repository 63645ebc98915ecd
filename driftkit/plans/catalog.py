"""Every job by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftkit.plans import capacity, dictionary, inventory, labels
from driftkit.streaming import version_reports


def _takes_tables_only(fn) -> bool:
    params = inspect.signature(fn).parameters.values()
    return [p.name for p in params if p.default is inspect.Parameter.empty] == ["spark", "tables_dir"]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of ``(spark, tables_dir)``, over the plan modules.

    Jobs that need more than a folder of tables (such as a folder of collected
    library files) are left out; call them directly.
    """
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (capacity, dictionary, labels, inventory):
        for name, fn in vars(module).items():
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and _takes_tables_only(fn)
            ):
                found[name] = fn
    found["ingest_version_reports"] = version_reports.ingest_version_reports
    return dict(sorted(found.items()))
