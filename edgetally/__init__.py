"""Long-term archiving and reporting of sampled CDN traffic statistics on Apache Spark.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations. ``sources`` handles
storage I/O. ``jobs`` and ``streaming`` combine these into batch and streaming jobs, and ``plans`` runs
each of them by name on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so that executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
