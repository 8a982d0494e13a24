"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. All of its operators follow the same rules:

* Texts are never truncated, and no rows are dropped by sampling. Only model fitting may use a bounded sample.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
* Every input row gets a result. Rows with the same id and text are treated as one document and share a result;
  null ids are treated like any other id and sort last.
* Intermediate results are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""
