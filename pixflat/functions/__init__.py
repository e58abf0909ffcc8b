"""Column builders: pure expressions with no actions and no joins."""

from pixflat.functions.status import SETTLEMENT_RULES, settlement_code
from pixflat.functions.scope import classify_scope, pick_transferred_account
from pixflat.functions.clock import RunClock, run_clock_columns

__all__ = [
    "SETTLEMENT_RULES",
    "settlement_code",
    "classify_scope",
    "pick_transferred_account",
    "RunClock",
    "run_clock_columns",
]
