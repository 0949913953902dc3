"""Reconciliation settings."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rules:
    """Thresholds and options of one reconciliation run.

    amount_tolerance: largest allowed absolute amount difference (inclusive).
    date_window: largest allowed gap, in whole elapsed days (inclusive).
    money: ``"double"`` compares amounts as binary floats, so a difference of
        exactly 0.05 can land just above 0.05; ``"decimal"`` compares the exact
        decimal value of the amount text.
    one_to_one: a posting used by the heuristic pass is consumed: only the least
        txn_id that chose it receives it, with all ledger columns, and the
        posting's own ledger-only row disappears.
    null_safe_keys: missing ids pair with each other in the id pass (every null
        txn_id row with every null external_id row).
    """

    amount_tolerance: float = 0.05
    date_window: int = 2
    money: str = "double"
    one_to_one: bool = False
    null_safe_keys: bool = False

    def __post_init__(self) -> None:
        if self.money not in ("double", "decimal"):
            raise ValueError(f"money must be 'double' or 'decimal', not {self.money!r}")
        if self.date_window < 0:
            raise ValueError("date_window must be >= 0")
        if self.amount_tolerance < 0:
            raise ValueError("amount_tolerance must be >= 0")

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DEFAULT = Rules(0.05, 2)
STRICT = Rules(0.01, 1)
LOOSE = Rules(0.10, 3)
