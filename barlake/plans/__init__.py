"""Named jobs: each reads a folder of tables and returns its result as a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding one
Parquet file per table; optional parameters have the defaults documented on
the job.  Jobs that write tables do so under the session's checkpoint folder.
"""
