"""Record layouts shared by readers, jobs and tests."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten positional fields of an exported comment record, in file order.
COMMENT_FIELDS = (
    "label",
    "comment",
    "author",
    "subreddit",
    "score",
    "ups",
    "downs",
    "date",
    "created_utc",
    "parent_comment",
)

COMMENT_RECORD = T.StructType(
    [
        T.StructField("label", T.IntegerType(), True),
        T.StructField("comment", T.StringType(), True),
        T.StructField("author", T.StringType(), True),
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("score", T.IntegerType(), True),
        T.StructField("ups", T.IntegerType(), True),
        T.StructField("downs", T.IntegerType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("created_utc", T.StringType(), True),
        T.StructField("parent_comment", T.StringType(), True),
    ]
)

COMMENT_RECORD_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString().upper()}" for f in COMMENT_RECORD.fields
)

# Verdict names printed for a prediction of 0.0 and of anything else.
NEGATIVE_VERDICT = "Not Sarcastic"
POSITIVE_VERDICT = "Sarcastic"
