"""Array kernels that process a size-bounded subgraph inside a Spark task.

Spark identifies the subgraphs, checks their sizes, distributes them and combines the results. Subgraphs larger
than ``spark.cograph.task.maxEdges`` bypass these kernels: the operators process them with joins instead.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
