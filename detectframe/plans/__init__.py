"""Whole jobs over a folder of stored tables: ``job(spark, data_dir) -> DataFrame``."""
