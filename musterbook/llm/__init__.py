"""Text corpus preparation for language-model training.

Operators read documents from the columns ``doc_id`` (an integer) and ``text``. Operators with
their own output schema ignore all other columns, while filters preserve every input column
regardless of its name. Nothing else in musterbook depends on this subpackage.
"""
