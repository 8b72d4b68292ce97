"""Preparing language-model training data: filtering, de-duplication, mixing, packing and search.

Every operator takes DataFrames and returns a DataFrame; the functions that take
``(spark, source_dir)`` apply an operator with production settings to a whole stored table.
Operators use only the columns that they name, so further columns of the input, whatever they are
called, never reach the result. Null texts count as empty.
"""
