"""Column-level helpers: vocabulary, text folding and null-aware arithmetic."""

from cropledger.functions.columns import (
    extraction_rate,
    no_neg_zero,
    pick,
    ratio,
    skip_sum,
    strict_sum,
    zero,
)
from cropledger.functions.text import fold_accents, fold_name, fold_text

__all__ = [
    "extraction_rate",
    "fold_accents",
    "fold_name",
    "fold_text",
    "no_neg_zero",
    "pick",
    "ratio",
    "skip_sum",
    "strict_sum",
    "zero",
]
