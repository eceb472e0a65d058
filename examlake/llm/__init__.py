"""Prepare a text corpus for training language models: extract, score, clean, search and mix."""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
