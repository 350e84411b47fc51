"""Operators that turn a raw corpus into training data for a language model.

Unless documented otherwise, they take a DataFrame with `doc_id` and `text`. They process text without
truncation and treat null text as empty. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
