"""Column layout of the reconciled table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Processor side of a reconciled row: typed feed column -> reconciled column.
PROCESSOR_SIDE = (
    ("txn_id", "txn_id"), ("user_id", "user_id_p"), ("merchant", "merchant"),
    ("amount", "amount_p"), ("currency", "currency_p"), ("created_at", "created_at"),
    ("settled_at", "settled_at"), ("status", "status_p"), ("received_at", "received_at_p"),
)
LEDGER_SIDE = (
    ("entry_id", "entry_id"), ("external_id", "external_id"), ("user_id", "user_id_l"),
    ("amount", "amount_l"), ("currency", "currency_l"), ("posting_date", "posting_date"),
    ("account", "account"), ("status", "status_l"), ("received_at", "received_at_l"),
)

P_COLS = [out for _, out in PROCESSOR_SIDE] + ["dup_flag_p"]
L_COLS = [out for _, out in LEDGER_SIDE] + ["dup_flag_l"]
PASS1_COLS = P_COLS + L_COLS + ["_merge"]
RECONCILED_COLS = PASS1_COLS + ["match_flag"]

# Ledger columns that the heuristic pass fills into a processor row.
FILLED_COLS = ("external_id", "user_id_l", "amount_l", "currency_l", "posting_date")


def quoted(names: Iterable[str]) -> list[Column]:
    """Columns by exact name, also where a name holds a dot."""
    return [F.col(f"`{name}`") for name in names]


def extra_names(p: DataFrame, l: DataFrame) -> tuple[dict[str, str], dict[str, str]]:
    """Undocumented columns of each typed feed and their names in the reconciled table.

    A column keeps its name, unless both feeds or the reconciled table have it:
    then it ends in ``_p`` or ``_l``.
    """
    extra = [[c for c in feed.columns if c not in dict(side)] for feed, side in ((p, PROCESSOR_SIDE), (l, LEDGER_SIDE))]
    taken = {c.lower() for c in RECONCILED_COLS} | {c.lower() for c in extra[0]} & {c.lower() for c in extra[1]}
    named: tuple[dict[str, str], dict[str, str]] = ({}, {})
    for columns, suffix, out in zip(extra, ("_p", "_l"), named):
        for c in columns:
            out[c] = c
            while out[c].lower() in taken:
                out[c] += suffix
            taken.add(out[c].lower())
    return named


def suffix_processor(p: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    return p.select(*[F.col(f"`{src}`").alias(out) for src, out in (*PROCESSOR_SIDE, *(extra or {}).items())])


def suffix_ledger(l: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    return l.select(*[F.col(f"`{src}`").alias(out) for src, out in (*LEDGER_SIDE, *(extra or {}).items())])
