"""Text corpus preparation for LLM training: filtering, deduplication and packing.

Operators take documents as a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless
documented otherwise:

* Null text is treated as empty. Each text is processed in full, so task memory scales with the
  longest text in the task.
* A null ``doc_id`` is passed through like any other ID.
* Empty input produces an empty result with the usual schema.
* Other columns are never read, regardless of name. Operators that return documents preserve them.
"""
