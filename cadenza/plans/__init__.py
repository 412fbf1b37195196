"""End-to-end jobs over a data folder. Each public function takes
``(spark, data_dir)`` and returns the job's main result as a DataFrame."""
