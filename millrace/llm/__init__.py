"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and, where sites or sources matter, a
``source``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- invalid UTF-8 bytes are decoded as U+FFFD;
- every input row produces one output row, including duplicates and rows with a null id;
- empty input produces an empty result with the usual schema;
- extra columns are ignored or passed through, and an output column overwrites one of the same name.
"""
