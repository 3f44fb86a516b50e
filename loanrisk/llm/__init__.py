"""Preparation of language-model training data on Spark.

Ten operators over a corpus of documents (deduplication, language and quality
models, decontamination, extraction, mixing, token files) and over an embedding
table. ``jobs`` runs each one over a folder of tables.

The modules here are shipped to the executors together with the functions that
tasks run, so a cluster needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
