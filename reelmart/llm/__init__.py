"""Operators that prepare text and web pages for training language models.

Each module implements one operator as DataFrame functions; ``queries`` applies them to a folder of tables.
Operators that add columns preserve every input row, including duplicates, and return no rows for empty input.
Other columns pass through unchanged, nulls included, unless an output column of the same name replaces them.
Invalid UTF-8 in a text is read as U+FFFD, so a corrupt row cannot fail a job; archives keep the original bytes.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
