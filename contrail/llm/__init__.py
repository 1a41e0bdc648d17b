"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame of
decisions (which documents to keep, where each one goes, what to cut), and the
job over a folder of tables that applies it. Modules that need intermediate
tables write them to the shared folder named by ``spark.checkpoint.dir``, so a
lost executor never costs more than the tasks it was running.
"""
