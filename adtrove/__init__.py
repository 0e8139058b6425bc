"""Spark jobs that build and maintain an inventory of the media in online ads."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
