"""Column expressions shared by the operators."""

from dealstar.functions.dates import parse_deal_date
from dealstar.functions.nulls import NULL_TOKENS, null_token_free, nullify_tokens
from dealstar.functions.numeric import round_half_even

__all__ = [
    "NULL_TOKENS", "null_token_free", "nullify_tokens", "parse_deal_date",
    "round_half_even",
]
