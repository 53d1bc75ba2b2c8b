"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise,
null text is treated as empty, words are delimited by ASCII whitespace, empty input produces empty output, and
additional columns are neither read nor modified, regardless of their names.
"""
