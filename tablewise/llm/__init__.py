"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the report that applies it to a folder of tables. Texts are
handed to Python as UTF-8 bytes in Arrow batches; Spark does the partitioning and shuffling.
"""
