"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. All operators follow the same conventions:

- Null text is treated as empty, and input text is never truncated.
- IDs may be null or duplicated. Null IDs sort last.
- An output column replaces an input column of the same name. Extra columns never interfere.
- Empty input produces an empty result with the usual schema.
- Results do not depend on how the input is partitioned.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
