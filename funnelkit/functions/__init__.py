"""Reusable column expressions and statistical helpers."""

from funnelkit.functions.columns import case_map, day_of, ever, flag, is_one, rounded_ratio

__all__ = ["case_map", "day_of", "ever", "flag", "is_one", "rounded_ratio"]
