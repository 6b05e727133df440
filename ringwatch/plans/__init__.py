"""Jobs over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` — ``data_dir`` holds
one ``<table>.parquet`` per input table — and returns the job's result as a
DataFrame, or runs a job that writes its outputs to given paths.
"""
