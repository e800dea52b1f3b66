"""Built-in jobs. Each is a function that takes `(spark, data_dir)` and returns a DataFrame.

Jobs that stream or write also take `work_dir`, the directory for their outputs and checkpoints.
Rerunning a job with the same `work_dir` resumes it. Without one, the job starts from scratch in a
new directory under `spark.checkpoint.dir`.
"""
