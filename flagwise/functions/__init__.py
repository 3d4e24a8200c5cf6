"""Column-level building blocks: checks, exact rounding and the rule profile."""

from flagwise.functions.checks import any_of, as_double, in_code_set, whole_in_range
from flagwise.functions.rounding import pct_half_up
from flagwise.functions.rules import TRIP_RULES, TripRules

__all__ = ["any_of", "as_double", "in_code_set", "whole_in_range", "pct_half_up", "TRIP_RULES", "TripRules"]
