"""Named jobs over a folder of input tables.

Each ``*_query`` style function takes ``(spark, folder)`` and returns the
job's result as a lazy DataFrame; the ``run_*`` functions are the batch jobs
that also write their outputs. SQL constants next to a job state the same
result in portable SQL, used by the tests as an independent check.
"""
