"""Customer risk rating and related bank-data jobs, written as Spark DataFrame plans.

Packages: ``functions`` (column expressions and rules), ``sources`` (reading,
checking, versioning and publishing tables), ``operators`` (DataFrame
operators), ``plans`` (jobs over a folder of stored tables) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
