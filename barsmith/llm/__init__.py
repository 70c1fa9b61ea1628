"""Prepare text for language-model training: extract, filter, deduplicate, encode and pack.

Document operators read the ``doc_id`` and ``text`` columns and treat null text as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's Python kernels by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
