"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Documents have an integer ``doc_id`` and a ``text`` column. Operators that annotate or filter documents pass
all other columns through, regardless of name, except that an output column replaces an input of the same name.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors need numpy, pyarrow and xxhash installed, but not ledgerscan.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
