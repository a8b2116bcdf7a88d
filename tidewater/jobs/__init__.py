"""Ready-made jobs over a folder of parquet tables (``<name>.parquet``).

Each job takes ``(spark, data_dir)``, reads the tables it needs from that
folder, runs one operator with the deployment's parameters and returns the
result as a DataFrame. Jobs that write put their output below the session's
shared work folder (``spark.checkpoint.dir``) and return it read back.
"""
