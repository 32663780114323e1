"""Text corpus preprocessing for language model training: filtering, deduplication, chat formatting and mixing.

Operators read `doc_id` and `text`, and ignore or pass through all other columns regardless of name. Null text is
treated as empty, and empty input produces empty output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
