"""Text preprocessing for LLM training: archive, extract, filter, deduplicate and encode.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- An empty input produces an empty result with the usual schema.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  input column with the same name as an output column is overwritten.
- Operators that return a new table read only the specified columns.
"""

from pulsemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
