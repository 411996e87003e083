"""Operators that turn a table of documents into training data for language models.

An operator takes a DataFrame with a ``text`` column and, where documented, ``doc_id``, ``lang``
or ``source``. Unless its docstring says otherwise:

- every input row produces one output row, even if it is a duplicate or its ``doc_id`` is null;
- null text is treated as empty, and text is never truncated;
- empty input produces empty output;
- input columns with the same name as an output column are overwritten; others have no effect.
"""

import sys

from pyspark import cloudpickle

# Pickle the numpy code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
