"""Operators that prepare a text corpus for training language models.

Operators read only the `doc_id` and `text` columns, so extra columns never collide with their output.
Null text is treated as empty, and an empty table yields an empty result. Each document is processed whole
and must fit in a task's memory. Operators that filter or edit a corpus preserve all of its columns.
"""
