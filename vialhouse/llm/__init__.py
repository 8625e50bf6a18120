"""Text corpus preparation for language model training: extraction, cleaning, mixing and packing.

Nothing else in the library depends on this package. Task code is pickled by value, so executors
need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
