"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns, and vectors have ``vec_id`` and ``embedding``. IDs are integers.
Extra columns are ignored, or overwritten if their names collide with an operator's output columns.
Intermediate tables are written to new folders under ``spark.checkpoint.dir``, so losing an executor only reruns its
tasks.
"""
