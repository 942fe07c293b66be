"""Operators that prepare text corpora for language-model training.

Each module holds one operator: functions that take and return DataFrames,
plus one ``(spark, tables_dir) -> DataFrame`` function that applies it to the
whole ``documents`` or ``pages`` table.
"""
