"""End-to-end jobs over a folder of relocation tables.

Each public function here takes ``(spark, base_dir)``, reads the raw tables of
``base_dir`` and returns the job's result as a DataFrame.
"""
