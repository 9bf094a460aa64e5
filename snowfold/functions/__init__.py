"""Column expressions for cleaning and typing staging text; all built-in, so they stay in codegen."""

from snowfold.functions.clean import (
    blank_to_null,
    cast_decimal,
    cast_int,
    concat_strings,
    cut_spaces,
    date_parts,
    fit_text,
    guarded,
    is_blank,
    non_blank,
    parse_date,
    try_decimal,
    try_int,
    try_parse_date,
)

__all__ = [
    "blank_to_null", "cast_decimal", "cast_int", "concat_strings", "cut_spaces", "date_parts",
    "fit_text", "guarded", "is_blank", "non_blank", "parse_date", "try_decimal", "try_int",
    "try_parse_date",
]
