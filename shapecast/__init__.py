"""Pattern forecasting on price ticks with PySpark.

Subpackages: ``functions`` (column expressions), ``operators`` (series operators
and the blocked band join), ``sources`` (topics and landed files), ``plans``
(batch jobs), ``streaming`` (Structured Streaming jobs); ``queries`` names every
job as a function of a Spark session and a folder of stored tables.
"""
