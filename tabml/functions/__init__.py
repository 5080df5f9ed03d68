"""Column-level functions shared by the operators and jobs."""

from tabml.functions.columns import (
    client_title,
    extract_or_default,
    extract_title,
    fill_sentinel,
    finite_or_null,
    group_size,
    indicator,
    key_bucket,
)

__all__ = [
    "client_title",
    "extract_or_default",
    "extract_title",
    "fill_sentinel",
    "finite_or_null",
    "group_size",
    "indicator",
    "key_bucket",
]
