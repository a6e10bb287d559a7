"""Operators that prepare a text corpus for training language models.

They read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of name.
"""

from pyspark import cloudpickle

import marketlake

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(marketlake)
