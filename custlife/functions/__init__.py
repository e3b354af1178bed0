"""Column expressions shared by the operators."""

from custlife.functions.columns import (
    SEMANTICS,
    check_semantics,
    discounted_value_col,
    null_safe_join,
    parse_date_key_col,
    sample_tag_col,
    week_of_year_col,
)

__all__ = [
    "SEMANTICS",
    "check_semantics",
    "discounted_value_col",
    "null_safe_join",
    "parse_date_key_col",
    "sample_tag_col",
    "week_of_year_col",
]
