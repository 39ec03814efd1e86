"""meterline: Spark jobs for a daily taxi-trip batch system.

Subpackages: ``functions`` (column expressions), ``sources`` (files and the
partitioned trip table), ``operators`` (reusable DataFrame operators),
``plans`` (the jobs), ``streaming`` (Structured Streaming jobs) and
``models`` (MLlib models). ``cli`` runs the scheduled steps from
``spark-submit``.
"""
