"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of
their names. Null text is treated as empty, and empty input gives empty output. Nothing else in the
library imports this package.
"""
