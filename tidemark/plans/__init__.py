"""Jobs: each reads a folder of log tables and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the logs as
``<table>.parquet``. Jobs whose result is a table to keep also write it when
the session names a shared ``spark.checkpoint.dir``, and return what they
wrote; routed outputs are written as one folder per status.
"""
