"""Prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its operators take documents with `doc_id` and
`text` columns; `queries` applies each operator to stored tables.
"""
