"""Job entry points. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write also take `out_dir`, which holds their tables and checkpoints. Rerunning with the
same directory resumes from that state. If `out_dir` is omitted, each run uses a new directory
under `spark.checkpoint.dir`. The `sql` directory has plain SQL queries for the same results.
"""
