"""Operators for preparing language-model training data, and the jobs that run them on whole tables.

Texts come from a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``), web pages
from ``pages`` and vectors from ``embeddings``. Nothing else in the library depends on this
subpackage.
"""
