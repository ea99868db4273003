"""ironyml: binary text classification of comments on Spark.

The library learns to tell sarcastic comments from sincere ones. It cleans and
profiles a labelled comment table, builds TF-IDF, n-gram and Word2Vec features,
tunes six feature-plus-classifier recipes on a hold-out split, keeps the best by
validation ROC AUC, reports its test AUC, ranks the most class-indicative words
and scores new text in batch or as a stream.

Layout:

* ``ironyml.functions`` - column expressions (text predicates, cleaning, vectors).
* ``ironyml.sources``   - table readers, the TSV parser and the snapshot store.
* ``ironyml.operators`` - DataFrame -> DataFrame operators (filters, statistics,
  features, splitting, evaluation).
* ``ironyml.plans``     - recipes, tuning, training and scoring jobs.
* ``ironyml.streaming`` - Structured Streaming jobs.
* ``ironyml.jobs``      - one function ``(spark, table_root)`` per runnable job.
"""

__version__ = "0.1.0"
