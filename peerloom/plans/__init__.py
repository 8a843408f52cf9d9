"""Ready-to-run jobs. Each is called as `job(spark, source, ...)` and returns a DataFrame.

`source` is the dataset directory. Jobs that write output take a `target` directory, which defaults
to a new scratch directory. Parameter defaults are the school's standard settings.
"""
