"""Text corpus preparation for language model training: cleaning, mixing, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``. Reporting operators read only the
columns they need. Operators that filter or transform pass all other columns through, regardless
of their names. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
