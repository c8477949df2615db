"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

* A *word* is a run of characters other than space and U+0009 to U+000D, unless an operator
  documents otherwise. A null text has no words. Input texts are never truncated.
* Ids are integers. Each operator documents how it handles null and duplicate ids.
* An output column replaces an input column of the same name. All other columns pass through
  unchanged, regardless of their names.
* Results do not depend on partitioning or retries. Intermediate tables are written to the shared
  directory set in ``spark.checkpoint.dir``.
"""
