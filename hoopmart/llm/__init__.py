"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. `queries` applies each operator to a directory of
tables; the other modules provide functions over DataFrames or text columns.

All operators follow these rules; operator-specific behaviour is described in their docstrings:

- Text is processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- Text column functions are row-wise, so duplicate rows get identical results and nulls in other
  columns have no effect.
- Only the specified columns are read. Other columns may have any name: they are ignored, or passed
  through unchanged if the operator returns its input columns. An operator only overwrites its
  documented output columns.
- Operators that use Python workers limit worker memory through the session's
  `spark.sql.execution.arrow.maxBytesPerBatch`, which `hoopmart.session` configures. If it is unset,
  building the operator's Column or DataFrame sets it to 4 MB for the rest of the session.
"""
