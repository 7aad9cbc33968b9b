"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. Its operators share these conventions:

* Row-level operators return every input row, including duplicates, with their output columns added.
  An output column overwrites any input column of the same name; all other columns pass through.
* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Input text is never truncated.
* Empty input produces an empty result with the usual schema.
* All randomness comes from hashing a seed with the row, so reruns and task retries give the same result.
"""
