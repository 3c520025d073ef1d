"""Batch jobs.

Each job takes a SparkSession and a ``source`` that locates its input tables, and returns a DataFrame. Jobs
that write also take an ``output`` directory, write eagerly, and return rows read back from it. Where a job
can be expressed in SQL, ``sql/<job>.sql`` is the reference query that the tests compare its result against.
"""
