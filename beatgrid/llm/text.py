"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

#: A-Z become a-z; every other ASCII character that is no letter or digit becomes a space.
_WORD_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters and digits and of any other non-ASCII character."""
    return text.translate(_WORD_TABLE).split()


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()
