"""Preparation of language-model training text: filters, deduplication, mixing, tokens, sharding.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so the workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
