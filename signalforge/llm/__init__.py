"""Operators that prepare text, chats and vectors for training language models.

Functions of this package that run inside Python workers are sent along with each job, so executors
need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
