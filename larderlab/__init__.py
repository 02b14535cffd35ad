"""Curate, profile, classify and cluster a catalogue of branded foods on Apache Spark.

``functions`` builds column expressions, ``operators`` provides domain-agnostic DataFrame
transformations, ``sources`` handles I/O, and ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
