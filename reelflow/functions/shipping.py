"""Making executor-side Python independent of how the package is installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when Spark sends
    them to Python workers, instead of by import path.

    Only modules whose functions run in tasks (pandas UDFs, ``mapInPandas``)
    need this; everything else stays in the JVM.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
