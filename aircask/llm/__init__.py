"""Operators for preparing language-model training data with Spark.

Every operator takes and returns DataFrames. `queries.py` applies each one to a
folder of tables. Intermediate tables go below `spark.checkpoint.dir`.
"""
