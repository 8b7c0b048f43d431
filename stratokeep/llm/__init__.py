"""Operators that prepare a text corpus for training language models.

Operators that return document ids normalize their input with ``rows.documents``: rows with a null
id are dropped, rows are deduplicated by id keeping the maximum text, null text is treated as empty,
and all other columns are ignored.
"""
