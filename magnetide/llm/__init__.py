"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string.
- An output column overwrites any input column of the same name. Other input columns never affect
  the result, regardless of their names.
- Intermediate results reused by several steps are written to the shared checkpoint directory, so
  losing an executor only reruns that executor's tasks.
"""
