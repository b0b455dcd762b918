"""Operators that prepare text corpora for language model training.

Nothing else in the library depends on this package. Its executor-side code is pickled by value
and shipped with each task, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
