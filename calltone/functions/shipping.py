"""Make modules holding Python UDF code importable on executors.

Python workers unpickle UDFs by importing the module that defined them.
Modules registered here are pickled by value instead, so the UDFs run even
where the package is not installed on the executors.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
