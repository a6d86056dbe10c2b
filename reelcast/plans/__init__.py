"""End-to-end jobs over named tables. Each job function takes ``(spark, root, ...)`` where
``root`` is the folder holding the tables, and returns a DataFrame."""
