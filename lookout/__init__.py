"""Finding unusual user behaviour in security logs with Apache Spark.

Subpackages: ``sources`` (reading, staging, validated loading, keyed tables),
``functions`` (column expressions), ``operators`` (weekly features, rules,
split and scaling, the two detectors, fusion, reports, quality, graphs,
estimates), ``plans`` (detection runs and runnable jobs) and ``streaming``.
"""
