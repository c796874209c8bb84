"""Text corpus preparation for language model training. See ``README.md`` in this package for the operators.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, all operators follow these rules:

* Null text is treated as an empty string, and text is never truncated.
* IDs may be null or duplicated. Each input row is evaluated on its own text and gets exactly one result.
* Extra columns never affect an operator, regardless of their names. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
