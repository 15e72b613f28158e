"""Canonical zone names: the join key between reports, aliases and boundaries."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP = "Ñ"  # Ñ survives canonicalisation
# Latin-1 Supplement, Latin Extended-A/B, Latin Extended Additional, full-width forms.
_LATIN_BLOCKS = [*range(0x00A0, 0x0250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]
# All characters that Unicode counts as white space.
_BREAKS = "\t\n\v\f\r"
_WHITE_SPACE = _BREAKS + "".join(map(chr, [0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_COMBINING = "".join(map(chr, range(0x0300, 0x0370)))


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Latin and full-width characters whose compatibility decomposition
    keeps exactly one ASCII character, and that character.

    Built from the Unicode database over the Latin-1, Latin Extended and
    full-width blocks, so it covers every accented Latin letter without a
    hand-written list; any other non-ASCII character is dropped afterwards.
    """
    src, dst = [], []
    for cp in _LATIN_BLOCKS:
        ch = chr(cp)
        if ch == _KEEP:
            continue
        base = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def canonical_name(col: Column | str) -> Column:
    """Trim, upper-case, strip accents, drop other non-ASCII except Ñ, and
    collapse white-space runs to one space.

    The steps run in that order, so a name of only spaces becomes the empty
    string and characters dropped late are not trimmed again. A decomposed N
    plus combining tilde loses the tilde and becomes N. Characters that
    decompose into several letters (ligatures, fractions) are dropped.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _accent_table()
    c = F.upper(F.btrim(c, F.lit(_WHITE_SPACE)))
    # Combining marks have no counterpart, so translating drops them.
    c = F.translate(c, _BREAKS + src + _COMBINING, " " * len(_BREAKS) + dst)
    # Most names are done here; patterns take longer than all steps before.
    done = (F.octet_length(c) == F.length(c)) & ~F.contains(c, F.lit("  "))
    return F.when(done, c).otherwise(F.regexp_replace(F.regexp_replace(c, "[^\\x00-\\x7F" + _KEEP + "]", ""), " +", " "))
