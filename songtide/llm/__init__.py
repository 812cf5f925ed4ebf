"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow three rules:
null text is treated as an empty string, rows with a null id are dropped because they cannot be
reported, and extra columns are ignored regardless of their names. Empty input produces empty
output. Each operator documents how it handles ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
