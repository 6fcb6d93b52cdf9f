"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. The functions that take
``(spark, data_dir)`` run an operator with production parameters over a whole
stored table.
"""
