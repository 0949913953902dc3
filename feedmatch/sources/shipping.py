"""Let Python workers run this package's functions where it isn't installed.

Functions that operators hand to Python workers travel with their code instead
of by import name, so a cluster's workers need no copy of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package() -> None:
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
