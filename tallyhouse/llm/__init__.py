"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII whitespace.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
