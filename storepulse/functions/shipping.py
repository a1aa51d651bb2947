"""Shipping task-side Python code to executors.

Python functions that run inside Spark tasks (pandas UDFs, stateful
processors) are serialized on the driver.  By default a function from an
installed module is sent by reference and executors must be able to import
the same package.  Registering the module for serialization by value sends
the function definitions themselves, so the jobs run on clusters where the
package is only present on the driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
