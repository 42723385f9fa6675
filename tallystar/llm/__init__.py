"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes documents with the columns ``doc_id`` and ``text``
and handles edge cases as follows.

* Null text is treated as empty. Texts of any length are processed without truncation.
* Rows with a null ``doc_id`` are ignored, and rows that share a ``doc_id`` count as one document;
  see ``documents.deduplicate_by_doc_id``.
* Other columns are never read, so they cannot cause column name collisions.
* Empty input produces an empty result with the usual schema.
"""
