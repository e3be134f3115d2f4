"""The jobs on Structured Streaming.

Every stream job reads a folder where log files land (Parquet, with the log's
declared schema), keeps its progress and state in a checkpoint, and writes its
result to a table; running it again with the same output folder resumes where
it stopped. Event time trails the newest event by a fixed delay (the
watermark); events behind it are late and may be ignored, and windows or
deadlines past it are final.
"""
