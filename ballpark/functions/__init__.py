"""Scalar Column expressions shared by the jobs. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from ballpark.functions.columns import (
    full_name,
    gid_date,
    nonneg,
    plain_number,
    ratio_or_null,
    safe_div,
    zero_if_null,
)

__all__ = ["full_name", "gid_date", "nonneg", "plain_number", "ratio_or_null",
           "safe_div", "zero_if_null"]
