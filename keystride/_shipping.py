"""Ship modules that define Python UDFs to the workers by value.

Python workers may not have this package on their path (a notebook, a driver
started from another folder).  Registering a module with cloudpickle makes its
functions travel with the task instead of being imported by name.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
