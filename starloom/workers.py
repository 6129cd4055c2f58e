"""Shipping of functions that run in Python workers.

Functions handed to ``mapInPandas`` or ``mapInArrow`` are
pickled by value, so executors need the standard stack (pandas, pyarrow) but
not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
