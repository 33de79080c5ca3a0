"""Operators for preparing large text corpora: filtering, deduplication, mixing, tokenizing and sharding.

Each module holds one operator.  Its general functions take DataFrames; its
last function takes ``(spark, root)``, reads the corpus tables below ``root``
and returns the operator's report over all of them.
"""
