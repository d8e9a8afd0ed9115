"""Operators that turn a crawl into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, empty input gives empty output,
and output columns overwrite input columns of the same name. Intermediate results are checkpointed
to ``spark.checkpoint.dir``, so losing an executor only requires retrying its running tasks.
"""
