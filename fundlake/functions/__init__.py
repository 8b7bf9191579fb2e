"""Column-level functions: every function maps Columns to a Column, JVM-side."""

from fundlake.functions.ids import normalize_cnpj, is_valid_cnpj
from fundlake.functions.dates import parse_date, date_key, date_parts, month_key
from fundlake.functions.numbers import parse_measure, measure_parses, pct_change, ratio_pct
from fundlake.functions.text import NA_TOKENS, null_if_na, normalize_header_name, PLACEHOLDER

__all__ = [
    "normalize_cnpj", "is_valid_cnpj", "parse_date", "date_key", "date_parts", "month_key",
    "parse_measure", "measure_parses", "pct_change", "ratio_pct", "NA_TOKENS", "null_if_na",
    "normalize_header_name", "PLACEHOLDER",
]
