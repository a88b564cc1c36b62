"""Operators that prepare large text corpora for language-model training.

Each module holds one operator and the job that applies it to the tables of a
data folder.  Python code runs inside Spark tasks on Arrow batches with NumPy;
Spark partitions, shuffles and joins everything that leaves a batch.
"""
