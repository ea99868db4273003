"""Column expressions over comment text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and composes with any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the model tokeniser splits at: Java's ``\s`` class
# (space, tab, newline, vertical tab, form feed, carriage return).
TOKEN_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]"

# Cleaning patterns, applied in this order after lower-casing and trimming:
# characters replaced by a space, then characters that are deleted.
STRICT_TO_SPACE = "[/(){}\\[\\]\\|@,;!]"
STRICT_DELETE = "[^a-zA-Z _]"
KEEP_SYMBOLS_TO_SPACE = "[/(){}\\[\\]\\|@,;]"
KEEP_SYMBOLS_DELETE = "[^0-9a-z #+_]"

# Control characters and space, stripped from both ends by the basic cleaner.
_EDGE_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"

CLEANING_PROFILES = ("basic", "strict", "keep_symbols")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: Column | str) -> Column:
    """True when the text is present and holds something besides U+0020 spaces.

    Only the plain space counts as blank: a lone tab, a newline or a
    non-breaking space is text. Null text gives false, never null.
    """
    c = _col(c)
    # Written without coalesce so Catalyst can push the null check to the
    # scan; NULL AND FALSE is FALSE, so a null text still gives false.
    return c.isNotNull() & (F.translate(c, " ", "") != F.lit(""))


def clean(c: Column | str, profile: str = "basic") -> Column:
    """Clean text with one of the profiles in ``CLEANING_PROFILES``.

    * ``basic``: lower-case, then strip every character at or below U+0020
      from both ends; inner whitespace is untouched.
    * ``strict``: basic, then punctuation to spaces, everything but ASCII
      letters, space and underscore deleted, spaces trimmed and collapsed.
    * ``keep_symbols``: like strict but keeps digits, ``#`` and ``+`` and
      deletes ``!`` instead of turning it into a space.

    Null stays null.
    """
    c = _col(c)
    basic = F.regexp_replace(F.lower(c), _EDGE_CONTROL, "")
    if profile == "basic":
        return basic
    if profile == "strict":
        to_space, delete = STRICT_TO_SPACE, STRICT_DELETE
    elif profile == "keep_symbols":
        to_space, delete = KEEP_SYMBOLS_TO_SPACE, KEEP_SYMBOLS_DELETE
    else:
        raise ValueError(f"unknown cleaning profile {profile!r}; use one of {CLEANING_PROFILES}")
    spaced = F.regexp_replace(basic, to_space, " ")
    kept = F.regexp_replace(spaced, delete, "")
    return F.regexp_replace(F.trim(kept), " {2,}", " ")


def append_context(text: Column | str, context: Column | str, sep: str = "") -> Column:
    """Text followed by ``sep`` and the context value.

    A null context leaves the text unchanged and a null text stays null, so
    no literal ``null`` ever leaks into the model input.
    """
    text, context = _col(text), _col(context)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        context.isNull(), text
    ).otherwise(F.concat(text, F.lit(sep), context))


def _split_dropping_trailing(c: Column, trimmed: Column, pattern: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are dropped,
    leading and inner ones kept; an empty string gives one empty piece and a
    string made only of separators gives none."""
    empty = F.array().cast("array<string>")
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).when(
        F.length(trimmed) > 0, F.split(trimmed, pattern, -1)
    ).when(F.length(c) == 0, F.array(F.lit(""))).otherwise(empty)


def space_words(c: Column | str) -> Column:
    """Words of a text split at single U+0020 spaces, case and punctuation kept.

    Empty words from leading or doubled spaces are kept, trailing ones are
    dropped: ``'A  b '`` gives ``['A', '', 'b']``.
    """
    c = _col(c)
    return _split_dropping_trailing(c, F.rtrim(c), " ")


def model_tokens(c: Column | str) -> Column:
    """Model tokens: lower-cased text split at every whitespace character.

    The same tokens as ``pyspark.ml.feature.Tokenizer``; punctuation stays
    attached, ``'a\\tb\\nc'`` gives ``['a', 'b', 'c']`` and ``'\\t'`` gives ``[]``.
    """
    lowered = F.lower(_col(c))
    trimmed = F.regexp_replace(lowered, TOKEN_SEPARATORS + "+\\z", "")
    return _split_dropping_trailing(lowered, trimmed, TOKEN_SEPARATORS)


def word_ngrams(tokens: Column | str, n: int) -> Column:
    """Consecutive ``n``-token windows joined by one space (no shorter grams).

    Fewer than ``n`` tokens give an empty array, as ``pyspark.ml.feature.NGram``.
    """
    tokens = _col(tokens)
    count = F.size(tokens) - F.lit(n - 1)
    return F.when(
        count > 0,
        F.transform(
            F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
            lambda i: F.array_join(F.slice(tokens, i, n), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))
