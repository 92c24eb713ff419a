"""Preparation of text and embedding tables for training language models.

Functions that run on executors are sent there with their code, so the package needs to
be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
