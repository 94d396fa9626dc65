"""loomkit: batch and streaming text, recommendation, clustering and
link-harvesting jobs expressed as Spark DataFrame plans.

Every operator takes DataFrames (plus column names and parameters) and
returns a lazy DataFrame, so Catalyst sees one plan per job and can push
filters and projections down to the scan.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the package's own functions to Python workers by value, so the few
# per-partition steps (frequent-item summaries, row numbering, k-means
# rounds, downloads) run even where workers cannot import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
