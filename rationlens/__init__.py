"""Spark jobs that compare district ration allocations with actual offtake.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the detectors and
forecasters, and ``sources`` all storage I/O. The jobs in ``plans`` and ``streaming`` compose them; each takes a
SparkSession and the input data directory, and returns a DataFrame.
"""

__version__ = "0.1.0"
