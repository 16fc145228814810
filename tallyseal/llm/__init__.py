"""Text preprocessing for language model training: filtering, deduplication, search, scoring and tokenization.

The operators share these conventions:

- They read only the columns they specify, so other columns can have any name. Filters return the retained rows
  unchanged.
- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts are always processed whole: a task
  handles a batch of a few megabytes, or a single longer text, and needs about 30 times that size in memory.
- There is one label or score per input row. ``doc_id`` is a pass-through integer that may be null or duplicated.
- Empty input produces an empty result with the usual schema.
"""
