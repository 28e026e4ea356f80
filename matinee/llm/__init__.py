"""Text corpus preparation for language-model training: cleaning, scoring and packing.

Every operator takes a table of documents with an integer ``doc_id`` and a ``text``. All operators
handle edge cases the same way:

* A null text is treated as empty, and long texts are never truncated.
* Operators that process each text independently return one row per input row, regardless of id.
* Operators that compare documents key on the id: see :func:`matinee.llm.corpus.deduplicate_by_id`.
* Other columns are never read, so their names cannot collide. Empty input gives an empty result.

Task code is pickled by value, so this library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
