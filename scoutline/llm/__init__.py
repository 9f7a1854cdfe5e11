"""Prepare text for training language models: extract, filter, deduplicate, mask, tokenize and shard it.

The jobs read these tables from a data directory:

- ``documents``: ``doc_id`` long, ``text``, ``lang``, ``source`` string, ``n_chars`` long
- ``labels``: ``doc_id`` long, ``quality`` and ``toxic`` int (0 or 1), for a subset of the documents
- ``benchmark``: ``item_id`` long, ``text`` string; evaluation items that must be excluded from the corpus
- ``pages``: ``page_id`` long, ``url``, ``html`` string

Nothing else in Scoutline depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors don't need Scoutline installed. Broadcast variables use
# the standard pickle module instead, so they must contain only plain values.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
