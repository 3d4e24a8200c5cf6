"""End-to-end jobs; each query job takes ``(spark, tables_dir)``."""
