"""Preparing text corpora for language-model training: cleaning, scanning, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators treat edge cases alike:

- Null text is treated as empty, and text is never truncated, regardless of length.
- A null ``doc_id`` is a valid id and sorts last. Ids need not be unique.
- Extra columns are passed through, unless an output column of the same name overwrites them.
- An empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
