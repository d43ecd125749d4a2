"""Operators that prepare text corpora for training language models.

Document operators read only the ``doc_id`` (integer) and ``text`` columns, so other columns cannot
cause name collisions. Null text is treated as empty, invalid UTF-8 is treated as U+FFFD, texts are
never truncated, and empty input produces empty output. Each operator documents how it handles null
and duplicate ids.

Nothing else in riskloom imports this package.
"""
