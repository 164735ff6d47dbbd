"""Prepare text corpora for language-model training: filter, deduplicate, score and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and long texts are never truncated.
* Every input row is a separate document, even if it duplicates another row or has a null id.
* An empty input produces an empty result with the usual schema.
* Extra columns never affect a result, regardless of their names. Operators that return documents
  pass them through unchanged, and the others ignore them.

Nothing else in the library depends on this subpackage.
"""
