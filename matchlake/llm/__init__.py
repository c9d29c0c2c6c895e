"""Text preprocessing operators for language model training.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- IDs are passed through, so null or duplicate IDs get no special handling.
- Other columns are ignored, regardless of their names. Filters return them unchanged.
- Empty input produces an empty result with the usual schema.

All operators are deterministic, and intermediate results are written to the session's shared
directory, so a task retried after executor loss produces the same rows.
"""
