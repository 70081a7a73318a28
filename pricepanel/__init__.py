"""Monthly medicine price panels on Spark.

``functions`` contains column expressions, ``operators`` domain-independent DataFrame
transformations, ``sources`` readers and writers, ``plans`` the batch jobs and ``streaming`` the
streaming jobs.
"""

__version__ = "0.1.0"
