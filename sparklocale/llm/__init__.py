"""Preparation of text corpora for training language models, as Spark jobs.

Every job takes a table of documents (``doc_id``, ``text``, ``lang``, ``source``) or of
vectors and works on whole tables and whole texts.  Functions that run in Python workers
carry this package's code with them, so workers need only the third-party libraries.
"""

from pyspark import cloudpickle

import sparklocale

cloudpickle.register_pickle_by_value(sparklocale)
