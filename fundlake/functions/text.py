"""Text helpers: missing-value tokens and header-name normalisation."""

from pyspark.sql import Column, functions as F

# Cell texts that count as missing, as the pandas CSV reader treats them by default.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Placeholder the registry uses for a value that was not given ("not informed").
PLACEHOLDER = "NÃO INFORMADO"

# A UTF-8 byte-order mark decoded as ISO-8859-1 reads as these three characters.
LATIN1_BOM = "ï»¿"
UNICODE_BOM = "﻿"


def null_if_na(c: Column) -> Column:
    """Null when the cell text is exactly one of ``NA_TOKENS``, else the text unchanged."""
    return F.when(~c.isin(NA_TOKENS), c)


def normalize_header_name(c: Column) -> Column:
    """Drop one leading byte-order mark (either form), trim outer white space, upper-case."""
    no_bom = F.when(c.startswith(LATIN1_BOM), F.substring(c, 4, 1 << 30)).when(
        c.startswith(UNICODE_BOM), F.substring(c, 2, 1 << 30)
    ).otherwise(c)
    # outer white space: ASCII spaces and controls 0x1c-0x1f, next-line and no-break space
    ws = r"[\s\x1c-\x1f\u0085\u00a0]"
    return F.upper(F.regexp_replace(no_bom, f"^{ws}+|{ws}+$", ""))
