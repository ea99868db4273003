"""Column expressions used across the library."""

from ironyml.functions.text import (
    append_context,
    clean,
    has_text,
    model_tokens,
    space_words,
    word_ngrams,
)
from ironyml.functions.vectors import margin_of, sparse_entries, vector_element

__all__ = [
    "append_context",
    "clean",
    "has_text",
    "margin_of",
    "model_tokens",
    "space_words",
    "sparse_entries",
    "vector_element",
    "word_ngrams",
]
