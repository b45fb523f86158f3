"""Text corpus preparation for language-model training: extraction, scoring, deduplication, mixing and output.

Each module implements one DataFrame operator; ``core`` contains shared utilities, and ``queries`` applies
the operators to a folder of tables. Documents have an integer ``doc_id`` and a ``text``. Unless an operator
documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Every input row gets a result, even if its ``doc_id`` is null or duplicated. Empty input produces empty output.
- Operators ignore columns they do not reference. Added columns overwrite existing columns of the same name.

Nothing else in the library imports this package.
"""
