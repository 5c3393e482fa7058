"""Corpus preparation for language-model training: filter, deduplicate, mix and pack documents.

Each module holds one operator with its own general interface; ``queries``
applies the operators to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
