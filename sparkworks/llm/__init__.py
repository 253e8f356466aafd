"""Operators that preprocess text for language model training.

Operators take a document table with ``doc_id`` and ``text`` columns, plus ``lang`` or ``source``
where documented. Unless an operator states otherwise:

* null text is treated as empty, and text is never truncated;
* a *word* is a maximal run of characters other than U+0020 and U+0009 to U+000D;
* rows with a null id are dropped, and the rest are deduplicated by id (see
  :func:`sparkworks.llm.tables.deduplicate_by_id`);
* extra columns are ignored regardless of name, and empty input produces an empty result.

Executor-side functions are pickled by value, so workers need NumPy, PyArrow, regex, xxhash and
zstandard, but not this library. These functions must therefore not depend on sparkworks code
outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
