"""Operators that turn a raw text corpus into training data for a language model.

Nothing else in the library imports this package. Document operators read the ``doc_id`` (integer)
and ``text`` columns, and some also read ``lang`` or ``source``. All other columns are passed
through, unless an output column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
