"""Jobs: functions of (spark, data_dir) that compose operators into results.

`data_dir` is the folder holding the landed tables as `<name>.parquet`.
"""
