"""Jobs, organized by domain.

A job is a function that takes a SparkSession and the input table directory, and returns its result. Jobs that
write output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Jobs are
composed of DataFrame transformations that can also be used on their own.
"""
