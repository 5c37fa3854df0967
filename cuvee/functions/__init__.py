"""Column expressions shared by the operators."""

from cuvee.functions.columns import (
    bin_by_cuts,
    clean_variety,
    encode_type,
    keyed_uniform,
    nan_to_null,
    parse_log_time,
    round_to,
    uniform_between,
)

__all__ = [
    "bin_by_cuts", "clean_variety", "encode_type", "keyed_uniform", "nan_to_null",
    "parse_log_time", "round_to", "uniform_between",
]
