"""Structured Streaming versions of the feed jobs.

Delivered files land in a folder; each job reads them as a file stream
(``maxFilesPerTrigger`` files per micro-batch) and keeps its progress in a
checkpoint folder, so a restart resumes after the last committed batch.
Sinks are either Spark's file sink (exactly once by itself) or
``foreachBatch`` writes into a folder named by the batch id with overwrite,
so a batch replayed after a failure replaces its own earlier output.
"""
