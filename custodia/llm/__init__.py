"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface (any table with an id
and a text column); ``jobs`` applies them to the tables of one folder.  Python
runs only inside Spark tasks, on one batch of rows at a time.
"""
