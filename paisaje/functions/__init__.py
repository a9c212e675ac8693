"""Column expressions shared by the jobs (all JVM-side except ``name_key``)."""

from paisaje.functions.numeric import (
    mean_present,
    money,
    nan_to_null,
    positive_log10,
    round_half_even_to_long,
    sum_strict,
)
from paisaje.functions.documents import category_price, cost_prices, flatten_cost_documents

__all__ = [
    "mean_present", "money", "nan_to_null", "positive_log10", "round_half_even_to_long",
    "sum_strict", "category_price", "cost_prices", "flatten_cost_documents",
]
