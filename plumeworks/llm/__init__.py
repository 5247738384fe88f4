"""Prepare language model training data from crawled pages and documents.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
tasks, so executors need NumPy, Arrow, `xxhash` and `tokenizers`, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
