"""Strandloom: Spark pipelines that turn FASTQ reads into analysis-ready alignments, partitioned by region."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
