"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface on DataFrames and a
``*_job`` function of ``(spark, source)`` that applies it to the tables of a
source folder.  Rules that hold for all of them:

* a null text counts as an empty one, and empty tables give empty results;
* repeated rows are separate rows and each gets its own result;
* only the named columns are read, so further columns never clash.
"""
