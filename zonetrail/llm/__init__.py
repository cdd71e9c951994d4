"""Operators that prepare a text corpus for language model training. See ``README.md`` in this directory.

The input is a DataFrame of **documents** with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Operators preserve all input rows and columns. An output column replaces an input column of the same name, and no
  other column name is reserved.
- Documents are keyed by id and text. Rows with the same id but different text are distinct documents, and rows that
  match on both get the same result. Null ids sort last.
- Texts are never truncated. An empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
