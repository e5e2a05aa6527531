"""Native column expressions for splitting, masking and word extraction.

Every function here returns a ``Column`` built from Spark built-ins, so the
work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MASK = "***"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_dropping_trailing(c: Column, sep_regex: str, trailing_regex: str | None) -> Column:
    """Split like ``String.split``: trailing empty pieces go, inner and leading
    ones stay, a string without separator is one piece (even if empty), and a
    string made only of separators gives no piece. The trailing pattern is
    anchored with ``\\z``: ``$`` would also match before a final newline."""
    stripped = F.rtrim(c) if trailing_regex is None else F.regexp_replace(c, trailing_regex, "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", _empty_strings())
        .otherwise(F.split(stripped, sep_regex, -1))
    )


def space_pieces(content: Column | str) -> Column:
    """Pieces of a message as masking compares them: split at U+0020 only.

    Tabs, newlines and punctuation do not split, so ``word,`` or ``x\\nword``
    stay one piece. Trailing spaces vanish; leading and double spaces leave
    empty pieces that survive the rejoin.
    """
    c = _col(content)
    # rtrim removes trailing U+0020 only, which is exactly what is dropped.
    return _split_dropping_trailing(c, " ", None)


def mask_pieces(pieces: Column | str, hit_positions: Column | str, mask: str = DEFAULT_MASK) -> Column:
    """Rejoin pieces with single spaces, replacing the pieces whose 0-based
    position is listed in ``hit_positions`` (an array of ints, may be null)."""
    p = _col(pieces)
    hits = F.coalesce(_col(hit_positions), F.array().cast("array<int>"))
    return F.array_join(
        F.transform(p, lambda t, i: F.when(F.array_contains(hits, i), F.lit(mask)).otherwise(t)),
        " ",
    )


def count_exact(pieces: Column | str, token: str) -> Column:
    """Number of pieces exactly equal to ``token``."""
    return F.size(F.filter(_col(pieces), lambda t: t == F.lit(token)))


def count_pieces(content: Column | str, token: str) -> Column:
    """Number of pieces of a message exactly equal to ``token``. Only messages that
    hold it somewhere are cut into pieces."""
    c = _col(content)
    return F.when(~c.contains(token), F.lit(0)).otherwise(count_exact(space_pieces(c), token))


def letter_runs(text: Column | str) -> Column:
    """Maximal runs of Unicode letters (general category L), case kept."""
    return F.regexp_extract_all(_col(text), F.lit(r"\p{L}+"), 0)


def dot_pieces(text: Column | str) -> Column:
    """Sentences of a text cut at every '.', untrimmed, trailing empties dropped."""
    return _split_dropping_trailing(_col(text), r"\.", r"\.+\z")
