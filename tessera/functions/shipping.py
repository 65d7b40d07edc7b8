"""Making Python helpers available to Spark's Python workers.

Modules whose functions run inside UDFs are registered to be pickled by value,
so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions and classes of ``module_name`` by value in UDF closures."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
