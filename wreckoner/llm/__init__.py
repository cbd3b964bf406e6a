"""Text corpus preparation for language model training: filtering, deduplication and packing.

Nothing else in the library depends on this package. Its executor-side code is pickled by value and
shipped with each job, so the library doesn't need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
