"""Case-insensitive comparison of user names and words.

Two strings are equal ignoring case when they are equal after each character
is mapped to the simple lower case of its simple upper case, one character to
one: ``ß`` stays ``ß`` (not ``ss``) and ``İ`` becomes ``i`` (not ``i`` plus a
combining dot). Spark's ``lower`` already does that for almost every
character; the exceptions are rewritten first with ``translate`` so that the
whole fold stays a native, codegen-friendly column expression.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose fold differs from Spark's lower(), with the fold they take,
# as (code point, folded code point) in code point order. The capital sigma is
# included so that a final sigma folds to σ like every other sigma.
FOLD_EXCEPTIONS = [
    (0x00B5, 0x03BC),
    (0x0130, 0x0069),
    (0x0131, 0x0069),
    (0x017F, 0x0073),
    (0x0345, 0x03B9),
    (0x03A3, 0x03C3),
    (0x03C2, 0x03C3),
    (0x03D0, 0x03B2),
    (0x03D1, 0x03B8),
    (0x03D5, 0x03C6),
    (0x03D6, 0x03C0),
    (0x03F0, 0x03BA),
    (0x03F1, 0x03C1),
    (0x03F5, 0x03B5),
    (0x1C80, 0x0432),
    (0x1C81, 0x0434),
    (0x1C82, 0x043E),
    (0x1C83, 0x0441),
    (0x1C84, 0x0442),
    (0x1C85, 0x0442),
    (0x1C86, 0x044A),
    (0x1C87, 0x0463),
    (0x1C88, 0xA64B),
    (0x1E9B, 0x1E61),
    (0x1FBE, 0x03B9),
]

_FROM = "".join(chr(a) for a, _ in FOLD_EXCEPTIONS)
_TO = "".join(chr(b) for _, b in FOLD_EXCEPTIONS)

# Of these characters only İ becomes two in lower case; the others can be rewritten afterwards too.
_DOTTED_I = chr(0x0130)
_LOWERED = {a: b for a, b in FOLD_EXCEPTIONS if chr(a) != _DOTTED_I}
_ANY_LOWERED = "[" + "".join(map(chr, _LOWERED)) + "]"


def fold(col: Column | str) -> Column:
    """Per-character simple case fold of a string column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, _FROM, _TO))


def half_fold(text: Column) -> Column:
    """The part of the fold that is quick on long texts. :func:`finish_fold` does
    the rest, for which each word of many texts need be looked at once only."""
    return F.lower(F.replace(text, F.lit(_DOTTED_I), F.lit("i")))


def finish_fold(words: pa.Array) -> pa.Array:
    """The folds of words cut from texts that :func:`half_fold` returned."""
    rest = pc.match_substring_regex(words, _ANY_LOWERED)
    folded = [word.translate(_LOWERED) for word in words.filter(rest).to_pylist()]
    return pc.replace_with_mask(words, rest, pa.array(folded, words.type))


def fold_sql(expr: str) -> str:
    """The same fold as a SQL expression string, for ``F.expr`` and lambdas."""
    frm = _FROM.replace("'", "\\'")
    to = _TO.replace("'", "\\'")
    return f"lower(translate({expr}, '{frm}', '{to}'))"
