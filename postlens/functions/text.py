"""Column expressions for the three ways captions are turned into words.

All of them are built-in Spark SQL functions (Java regular expressions), so
they run inside whole-stage code generation with no Python in the loop.

* ``clean_caption``: delete everything but ASCII letters and ASCII white
  space, lower-case, strip white space at both ends.  ``"Café"`` becomes
  ``"caf"`` and ``"don't"`` becomes ``"dont"``.
* ``dictionary_words``: split a cleaned caption at single spaces, strip each
  piece and drop empty pieces.  ``"a\\nb"`` stays one word.
* ``profile_words``: split a cleaned caption at single spaces and keep every
  piece as it is, empty strings and ``"\\n"`` included.
* ``raw_tokens``: lower-case the raw caption with full Unicode rules and
  split it at every single ASCII white-space character.  Leading and
  interior empty tokens are kept, trailing ones are dropped, punctuation
  stays attached (``"Dog,"`` gives ``"dog,"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Java's \s and String.trim see it after cleaning:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = r"[ \t\n\x0B\f\r]"

_NOT_LETTER_OR_WS = r"[^a-zA-Z \t\n\x0B\f\r]"
_EDGE_WS = r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"
_BETWEEN_WORDS = r"[\t\n\x0B\f\r]* [ \t\n\x0B\f\r]*"
_TRAILING_WS = r"[ \t\n\x0B\f\r]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_ws(c: Column | str) -> Column:
    """Remove ASCII white space from both ends (unlike SQL TRIM, which
    removes only U+0020)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def clean_caption(c: Column | str) -> Column:
    """Keep ASCII letters and white space, lower-case, strip both ends."""
    kept = F.regexp_replace(_col(c), _NOT_LETTER_OR_WS, "")
    return strip_ascii_ws(F.lower(kept))


def split_at_spaces(cleaned: Column | str) -> Column:
    """Split at every single space; two spaces give an empty piece."""
    return F.split(_col(cleaned), " ", -1)


def profile_words(c: Column | str) -> Column:
    """Words of a caption as the cluster profile counts them: the cleaned
    caption split at single spaces with nothing removed."""
    return split_at_spaces(clean_caption(c))


def dictionary_words(c: Column | str) -> Column:
    """Words of a caption as the word dictionary counts them: split at
    single spaces, strip each piece, drop empty pieces."""
    # White space with a space in it ends a word; any other stays inside.
    return F.array_remove(F.split(clean_caption(c), _BETWEEN_WORDS, -1), "")


def raw_tokens(c: Column | str) -> Column:
    """Lower-case and split at each ASCII white-space character.

    Matches a Java ``split("\\\\s")``: trailing empty tokens are dropped, so
    text made only of white space gives an empty array, while the empty
    string gives one empty token.
    """
    lowered = F.lower(_col(c))
    body = F.regexp_replace(lowered, _TRAILING_WS, "")
    return (
        F.when(lowered == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, ASCII_WS, -1))
    )


def is_nonblank(c: Column | str) -> Column:
    """Not null and not empty after removing leading and trailing U+0020
    spaces.  Tabs, newlines and other white space count as content."""
    col = _col(c)
    return col.isNotNull() & (F.length(F.btrim(col, F.lit(" "))) > 0)
