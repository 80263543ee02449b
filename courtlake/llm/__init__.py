"""Operators that turn a document corpus into training data for language models.

Each module holds one operator with its own general interface; :mod:`.queries`
applies them to the ``documents`` and ``embeddings`` tables of a folder.
Nothing outside this package imports it.

Functions of this package travel to the Python workers by value, so executors
need numpy, pandas and the text libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
