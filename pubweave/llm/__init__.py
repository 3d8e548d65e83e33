"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Inputs are DataFrames with a ``text`` column
and, where results must identify documents, a ``doc_id``. Operators that add columns preserve all
rows and all other columns; an existing column with the same name is overwritten.
"""

from pubweave.session import register_pickle_by_value

register_pickle_by_value(__name__)
