"""Operators that turn a raw text corpus into training data for language models.

They read the ``doc_id`` (integer) and ``text`` columns, always process the full text, and treat
null text as empty. Other input columns never cause conflicts, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
