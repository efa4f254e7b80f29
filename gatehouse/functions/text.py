"""Text keys: accent- and case-insensitive matching, blank tests."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

def _accent_table() -> tuple[str, str]:
    """Map every precomposed letter of the basic plane, in any script, that is a
    base letter plus accents (by its canonical decomposition) to that base letter."""
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        decomposed = unicodedata.normalize("NFD", chr(cp))
        if len(decomposed) > 1 and all(unicodedata.combining(c) for c in decomposed[1:]):
            src.append(chr(cp))
            dst.append(decomposed[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Characters Python's str.isspace() treats as white space; Java's \s alone
# only knows the ASCII ones.
WHITESPACE_CLASS = (r"\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def strip_accents(col: Column) -> Column:
    """Remove accents from precomposed and decomposed letters alike."""
    return F.regexp_replace(F.translate(col, ACCENTED, UNACCENTED), r"\p{M}+", "")


def fold_key(col: Column) -> Column:
    """Matching key that ignores accents and letter case, as the service's
    database collation does.  White space is kept."""
    return F.lower(strip_accents(col))


def is_blank(col: Column) -> Column:
    """True when the text is NULL, empty or only white space."""
    return col.isNull() | ~col.rlike(f"[^{WHITESPACE_CLASS}]")
