"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` and ignore other columns unless documented
otherwise. ``jobs`` applies them to the tables in a directory. The rest of hireloom does not import
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
