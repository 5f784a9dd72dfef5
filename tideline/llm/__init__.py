"""Operators that prepare a text corpus for training language models.

Document operators read only the columns ``doc_id`` (an integer) and ``text``, so extra input
columns never cause name collisions. ``jobs`` applies each operator to a directory of tables.
"""
