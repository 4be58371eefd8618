"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator takes
a DataFrame with an integer ``doc_id`` and a ``text`` column, treats every row as a document and
treats null text as empty. Other columns may have any name; they are ignored or passed through.
Most operators scan their input more than once, so materialize expensive inputs first.
"""
