"""Runnable jobs: one function ``(spark, table_root)`` per job.

``table_root`` is the folder holding the input tables as
``<table_root>/<name>.parquet`` (``comments``, ``comment_lines``,
``incoming_texts``, ``search_space``). Every job returns a DataFrame; jobs
that write tables or models put them in the workspace (see
``ironyml.sources.store``). From a shell: ``python -m ironyml <job> <root>``.
"""
