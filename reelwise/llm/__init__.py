"""Operators that prepare text for training language models. Nothing else in the library depends on them.

A *document* table has the columns `doc_id` (an integer) and `text`, plus any extra columns. Operators
that return the input rows pass the extra columns through unchanged, except that a column with the
same name as one of the operator's documented outputs is overwritten.
"""
