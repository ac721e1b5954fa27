"""Runnable reports and jobs: each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the data set's Parquet tables. Every
function reads the tables it needs and returns a DataFrame; nothing is
collected to the driver.
"""
