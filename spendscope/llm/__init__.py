"""Operators that prepare text for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Reporting operators read only their documented columns, while filtering and rewriting operators
preserve the input schema, so extra columns may have any name. Ids may be null or duplicated. Empty
input returns an empty result with the usual schema.
"""
