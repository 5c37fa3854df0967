"""Incremental versions of the ingest and monitoring jobs on Structured Streaming.

Each job reads a folder of arriving Parquet files with the file source (oldest files first),
handles every micro-batch in ``foreachBatch`` and writes its output partitioned by batch id with
dynamic overwrite, so a micro-batch replayed after a failure replaces its own output instead of
adding to it. Progress lives in the checkpoint folder, so a restart resumes where the last
committed batch ended, neither repeating nor skipping input.
"""
