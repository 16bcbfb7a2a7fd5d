"""urna: election-results analytics on Spark.

Operators are lazy ``DataFrame -> DataFrame`` functions with column names as
parameters; ``urna.plans`` composes them into jobs that read the delivered
tables and return (or store) result tables.
"""

__version__ = "0.1.0"
