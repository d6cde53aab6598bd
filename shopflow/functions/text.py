"""Text expressions. All are built-in Catalyst expressions, so they stay inside codegen.

Comparison rules used across the shop:

* *folded* text ignores case and trailing U+0020 spaces (accents matter). It is the key
  for categories, product names, SKUs and order numbers.
* *identity* text ignores case and accents. It is the key for matching emails to
  reviewer ids.

Both are expressed as explicit key columns (rather than collations) so that grouping and
joining stay hash-based and the keys can be shuffled and compared like any string.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip U+0020 spaces at both ends only; tabs and no-break spaces stay."""
    return F.trim(col_of(c), F.lit(" "))


def rtrim_spaces(c: str | Column) -> Column:
    return F.rtrim(col_of(c), F.lit(" "))


def fold_key(c: str | Column) -> Column:
    """Key that ignores case and trailing spaces: lower(rtrim(s))."""
    return F.lower(rtrim_spaces(c))


def _accent_table() -> tuple[str, str, str]:
    """Characters of the Basic Multilingual Plane that lose their accents under NFD.

    Built by rule from the Unicode database: every precomposed character whose
    canonical decomposition is one base character plus combining marks maps to that
    base character, and every combining mark (non-zero combining class) is deleted.
    Characters without such a decomposition, such as 'ø' or 'ß', are left alone, as
    in NFD.
    """
    src, dst, drop = [], [], []
    for cp in range(0x00C0, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            drop.append(ch)
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst), "".join(drop)


_ACCENT_FROM, _ACCENT_TO, _MARKS = _accent_table()


def strip_accents(c: str | Column) -> Column:
    """Remove accents: precomposed letters become their base letter, combining marks go."""
    # translate() deletes characters of the first list that have no partner in the second
    return F.translate(col_of(c), _ACCENT_FROM + _MARKS, _ACCENT_TO)


def identity_key(c: str | Column) -> Column:
    """Key that ignores case and accents (used for emails and reviewer ids)."""
    return F.lower(strip_accents(c))


def split_tokens(c: str | Column, sep: str = ",") -> Column:
    """Split a packed list on a literal separator, trim U+0020 spaces, drop empty tokens.

    A NULL list gives an empty array. The separator is a plain character, never a regex.
    """
    pattern = "[" + sep.replace("\\", "\\\\").replace("]", "\\]").replace("^", "\\^") + "]" if len(sep) == 1 else _regex_escape(sep)
    parts = F.transform(F.split(col_of(c), pattern), lambda x: F.trim(x, F.lit(" ")))
    kept = F.filter(parts, lambda x: x != F.lit(""))
    return F.coalesce(kept, F.array().cast("array<string>"))


def _regex_escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if not ch.isalnum() else ch)
    return "".join(out)


def concat_text(*parts: str | Column) -> Column:
    """Concatenate with NULL read as empty text (numbers become their decimal text)."""
    return F.concat_ws("", *[col_of(p).cast("string") for p in parts])


def left_chars(c: str | Column, n: int) -> Column:
    """First n characters (code points)."""
    return F.substring(col_of(c), 1, n)


def last_digits(c: str | Column, n: int = 4) -> Column:
    """Last n digits of a number written in decimal and left-padded with zeros to n."""
    return F.right(F.concat(F.lit("0" * n), col_of(c).cast("string")), F.lit(n))


def contains_nonempty(needle: str | Column, haystack: str | Column) -> Column:
    """True when a non-empty needle occurs in the haystack (case-sensitive, binary)."""
    n = col_of(needle)
    return (F.length(n) > 0) & (F.instr(col_of(haystack), n) > 0)


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only U+0020 spaces."""
    x = col_of(c)
    return x.isNull() | (trim_spaces(x) == F.lit(""))
