"""Preparing text corpora for language-model training: filtering, near-duplicate
removal, decontamination, secret and license scans, mixing, and web archives."""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
