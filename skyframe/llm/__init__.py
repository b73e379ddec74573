"""Preparing text collections for language-model training, as Spark jobs.

Every operator takes and returns DataFrames with a ``doc_id`` and a ``text``
column; :mod:`skyframe.llm.jobs` applies them to a folder of tables.
"""
