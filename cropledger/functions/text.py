"""Text normalization as JVM-side column expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decomposition.

    Covers Latin-1 Supplement and Latin Extended-A/B and Additional: a letter is folded when its
    canonical decomposition is one ASCII letter followed by combining marks.
    Letters with a stroke have no decomposition and are listed beside it.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if (
            len(parts) > 1
            and base.isascii()
            and base.isalpha()
            and all(unicodedata.combining(m) for m in marks)
        ):
            src.append(ch)
            dst.append(base)
    # Stroked letters, which Unicode does not decompose: each with its base letter.
    strokes = {"Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ł": "L", "ł": "l", "Ħ": "H", "ħ": "h"}
    for ch, base in strokes.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, BASE_LETTERS = _accent_table()
#: The apostrophe and the accents that follow a letter as characters of their own.
DROPPED = "'" + "".join(map(chr, range(0x0300, 0x0370)))


def fold_accents(col: Column | str) -> Column:
    """Replace accented Latin letters by their base letter and drop apostrophes (')."""
    c = F.col(col) if isinstance(col, str) else col
    # translate() deletes characters of the source set that have no counterpart.
    return F.translate(c, ACCENTED + DROPPED, BASE_LETTERS)


def fold_name(col: Column | str) -> Column:
    """Folded and trimmed name, the form used to match mapping tables."""
    return F.trim(fold_accents(col))


def fold_text(text: str | None) -> str | None:
    """Python twin of fold_accents for driver-side parameters such as name lists."""
    if text is None:
        return None
    table = {ord(s): d for s, d in zip(ACCENTED, BASE_LETTERS)}
    return text.translate(table | dict.fromkeys(map(ord, DROPPED)))
