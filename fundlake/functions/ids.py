"""Fund tax-id (CNPJ) normalisation."""

from pyspark.sql import Column, functions as F

CNPJ_LENGTH = 14
ZERO_CNPJ = "0" * CNPJ_LENGTH


def normalize_cnpj(c: Column) -> Column:
    """Keep ASCII digits only and left-pad with zeros to 14; longer values stay long.

    A null id gives 14 zeros, so it is rejected by ``is_valid_cnpj``. ``lpad`` would
    truncate a 15-digit value to a valid-looking 14, so only short values are padded.
    """
    digits = F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(CNPJ_LENGTH)), F.lit("0"))


def is_valid_cnpj(normalized: Column) -> Column:
    """True for exactly 14 digits that are not all zeros (check digits are not tested)."""
    return (F.length(normalized) == CNPJ_LENGTH) & (normalized != ZERO_CNPJ)


def normalize_cnpj_text(value: str | None) -> str:
    """The same rule as ``normalize_cnpj`` for a single parameter value (e.g. a lookup id)."""
    digits = "".join(ch for ch in (value or "") if "0" <= ch <= "9")
    return digits.zfill(CNPJ_LENGTH) if len(digits) < CNPJ_LENGTH else digits
