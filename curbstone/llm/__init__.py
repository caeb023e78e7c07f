"""Text preprocessing for language-model training: cleaning, deduplication, mixing, formatting and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task. Executors need only NumPy, PyArrow and the codecs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
