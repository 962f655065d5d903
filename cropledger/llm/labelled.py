"""The split of documents into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of ids that models never learn from: CRC-32 of the id's text divisible by five.

    A null id counts as held out.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))
