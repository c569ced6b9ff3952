"""Column-level helpers: key normalisation, number parsing and rounding.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII blanks plus the Unicode
# space characters that scraped text carries (no-break, figure, ideographic...).
WS_CLASS = (
    r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]"
)
# The same characters, for functions that take a list of them.
WS_CHARACTERS = " \t\n\v\f\r\x1c\x1d\x1e\x1f\u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A plain decimal numeral: optional sign, digits with optional fraction, or a
# bare fraction, and an optional exponent.
NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

HOUSE_TYPES = ["1BHK", "2BHK", "PG"]
FURNISHINGS = ["Furnished", "Semi-Furnished", "Unfurnished"]
TRAFFIC_LEVELS = ["High", "Low", "Medium"]
FOOD_TYPES = ["Cloud Kitchen", "Restaurant"]
PRIORITY_LEVELS = ["Low", "Medium", "High"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, including tabs and no-break spaces."""
    return F.trim(col_(c), F.lit(WS_CHARACTERS))


def collapse_ws(c) -> Column:
    """Strip outer white space and turn each inner run into one ASCII space."""
    return F.regexp_replace(strip_ws(c), rf"{WS_CLASS}+", " ")


def norm_key(c) -> Column:
    """Comparable key: stripped, inner runs collapsed, lower-cased.

    Null, empty and the literal ``nan`` (any case) are missing.
    """
    return F.nullif(F.nullif(F.lower(collapse_ws(c)), F.lit("")), F.lit("nan"))


def tidy_text(c) -> Column:
    """Stripped and collapsed text that keeps its case; empty or ``nan`` is missing."""
    k = collapse_ws(c)
    return F.when((k == "") | (F.lower(k) == "nan"), F.lit(None).cast("string")).otherwise(k)


def canonical_label(c, labels: list[str]) -> Column:
    """Match a category against its canonical labels, ignoring case and outer space.

    Unmatched values (and nulls) become null.
    """
    known = F.create_map(*[F.lit(text) for label in labels for text in (label.lower(), label)])
    return F.try_element_at(known, F.lower(strip_ws(c)))


def parse_number(c) -> Column:
    """Parse a text cell as a double: a decimal numeral after stripping, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMERAL), s.cast("double"))


def round_even(c, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy's ``round`` does."""
    # Adding 0.0 turns a negative zero into zero.
    if digits == 0:
        return F.rint(col_(c)) + F.lit(0.0)
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def title_case(c) -> Column:
    """Capitalise each letter run that follows a non-letter; lower-case the rest.

    Matches Python's ``str.title`` for Latin text: ``OMX Road`` -> ``Omx Road``,
    ``J.P. Extension`` stays ``J.P. Extension``.  No trimming is done.
    """
    parts = F.split(col_(c), r"(?<=[^\p{L}])")
    cap = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(col_(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cap, ""))


def priority_level(c, default: str = "Medium") -> Column:
    """Low / Medium / High ignoring case and outer space; anything else is the default."""
    lab = canonical_label(c, PRIORITY_LEVELS)
    return F.coalesce(lab, F.lit(default))


def priority_weight(c) -> Column:
    """Weight of a priority level: Low 1, Medium 2, High 3."""
    return F.when(c == "Low", F.lit(1)).when(c == "High", F.lit(3)).otherwise(F.lit(2))


def rupees(c) -> Column:
    """``Rs.`` followed by the value rounded half to even, grouped by thousands.

    A null becomes ``Rs.0``.
    """
    v = F.coalesce(round_even(col_(c), 0), F.lit(0.0))
    return F.concat(F.lit("Rs."), F.format_number(v, 0))
