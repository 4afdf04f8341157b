"""Serialisation of the Python functions that run on executors."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need barlake installed.

    Its functions may call only their own module, other registered modules and third-party packages.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
