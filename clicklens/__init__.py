"""clicklens: log and clickstream analytics as Spark DataFrame jobs.

Subpackages: ``sources`` (readers of raw logs, ranges, documents),
``functions`` (column expressions), ``operators`` (DataFrame-to-DataFrame
transformations), ``sinks`` (writers), ``plans`` (queries and jobs over a
warehouse folder) and ``streaming`` (incremental, restartable jobs).
"""
