"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

*Documents* are any DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as empty, and malformed UTF-8 becomes replacement characters. Text is never
  truncated.
- A null or duplicate ``doc_id`` gets no special handling. Results depend on the text, and operators
  that add columns return one row for each input row.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""
