"""End-to-end jobs that apply the operators to the declared tables.

Every job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that
write tables also take `out_dir`: rerunning with the same directory overwrites a backfill, or
resumes a stream or a series of daily loads. If `out_dir` is omitted, they write to a new
directory under `spark.checkpoint.dir`.

Where a job's result can be expressed in SQL, a `..._SQL` constant next to the job holds a simple
reference query in DuckDB's dialect. The tests compare the two results.
"""
