"""Operators that prepare text and embedding corpora for language-model training.

Every operator takes and returns DataFrames and works on whole tables; each
module also holds a function of ``(spark, folder)`` that applies it to a folder
of tables.
"""
