"""Operators that prepare text corpora for language-model training.

Executors receive this package's functions together with the job, so they need
numpy and pyarrow but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
