"""Prepare text for LLM training: filtering, deduplication, redaction, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
