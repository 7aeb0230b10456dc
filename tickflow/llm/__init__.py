"""Preparation of text corpora for language-model training.

Documents are tables with ``doc_id`` and ``text``; every operator takes and
returns DataFrames, reads whole texts and keeps its work spread over the
cluster.  The package is shipped to Python workers by value, so executors need
no install of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
