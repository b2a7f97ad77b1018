"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface and a job of the form
``job(spark, tables_dir)`` that applies it to a whole table and reports per row.
"""
