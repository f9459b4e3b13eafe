"""Jobs: functions of `(spark, root)` that read the inputs under `root` and return a DataFrame."""
