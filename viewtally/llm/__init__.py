"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Null text is always treated as an empty string, and
empty input produces an empty result. Each operator's docstring describes its other edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
