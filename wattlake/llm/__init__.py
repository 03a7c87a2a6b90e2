"""Operators that turn a text corpus into training data: filtering, deduplication, mixing, search and encoding.

Document inputs have `doc_id` and `text` columns; vector inputs have `vec_id` and `embedding`. Other columns are
ignored or passed through, regardless of name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
