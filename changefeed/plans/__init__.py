"""Jobs over a folder of named tables.

Every job is a function ``job(spark, tables_dir, **params)`` that returns a
DataFrame; jobs that also write take the output locations as parameters.
"""
