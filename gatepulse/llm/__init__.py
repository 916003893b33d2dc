"""Text corpus preparation for language-model training: filter, deduplicate, redact, mix and pack.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

- null text is treated as an empty string;
- each text is loaded in full, so task memory usage grows with the longest document;
- null or duplicate ``doc_id`` values are allowed, and every input row gets its own result;
- other columns pass through, except those that share a name with an output column, which are
  overwritten, and ``_doc`` and ``_work``, which are reserved for internal use;
- empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
