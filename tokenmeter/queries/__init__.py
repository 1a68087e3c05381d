"""Built-in reports and jobs, each taking a SparkSession and a data directory.

The directory either contains one ``<table>.parquet`` per input table or is a state directory
written by earlier jobs. Reports read the tables and return a result. Jobs also leave their inputs
unchanged: they do a dry run in a new state directory under ``spark.checkpoint.dir`` and return
the output written there. To persist state between runs, use ``plans`` and ``streaming`` with
your own ``StateStore``, as the CLI does.
"""
