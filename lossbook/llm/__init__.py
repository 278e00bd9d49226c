"""Text preparation for language-model training: extract, filter, deduplicate, score, tokenize."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
