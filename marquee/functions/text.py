"""Column expressions for the title keys and field splits of the raw movie lists.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the JVM's String.trim strips from both ends.
_BLANKS = r"[\x00-\x20]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(c: Column | str) -> Column:
    """Text before the first '(' or the whole value when it has none.

    This is how every list turns 'Title (1999) {Episode}' into the title key; the trailing
    space and any quotes are kept.
    """
    return F.substring_index(col_of(c), "(", 1)


def strip_blanks(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends (``F.trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), rf"^{_BLANKS}+|{_BLANKS}+\z", "")


def unquote(c: Column | str) -> Column:
    """Remove every double quote."""
    return F.replace(col_of(c), F.lit('"'), F.lit(""))


def norm(c: Column | str) -> Column:
    """The join key of a title: quotes removed, then blanks stripped from both ends."""
    return strip_blanks(unquote(c))


def title_key(c: Column | str) -> Column:
    """cut, unquote and strip: '"Night Harbor" (1999) {Pilot}' becomes 'Night Harbor'."""
    return norm(cut(c))


def split_keep_empty(c: Column | str, pattern: str) -> Column:
    """Split at every match of ``pattern``, keeping empty fields; '' gives [''] (one empty field)."""
    c = col_of(c)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.split(c, pattern, -1))


def split_tab_runs(c: Column | str) -> Column:
    """Fields of a list line: split at every run of one or more tabs."""
    return split_keep_empty(c, "\t+")


def split_literal(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty fields."""
    return split_keep_empty(c, _regex_quote(sep))


def field(arr: Column, i: int) -> Column:
    """The 1-based i-th element of an array, or null when it is shorter."""
    return F.get(arr, i - 1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)
