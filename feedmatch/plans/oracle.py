"""DuckDB statements that state what the jobs return, for cross-checking.

Each statement runs over views named after the tables (processor_txns,
ledger_postings, rule_presets).  They build on ``reconciled_rows.sql``, an
independent row-by-row statement of the reconciliation rules, with a final
SELECT per job.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_FINAL = "SELECT * FROM r"


def reconciled_rows_sql(tolerance: float = 0.05, window: int = 2) -> str:
    with open(os.path.join(_HERE, "reconciled_rows.sql")) as f:
        text = f.read()
    return text.replace("${tolerance}", repr(float(tolerance))).replace("${window}", str(int(window)))


def over_reconciled(final_select: str, tolerance: float = 0.05, window: int = 2) -> str:
    """The reconciled-rows chain with its final SELECT replaced."""
    text = reconciled_rows_sql(tolerance, window).rstrip()
    assert text.endswith(_FINAL)
    return text[: -len(_FINAL)] + final_select


R_COLS = ("txn_id, user_id_p, merchant, amount_p, currency_p, created_at, settled_at, status_p, received_at_p, "
          "dup_flag_p, entry_id, external_id, user_id_l, amount_l, currency_l, posting_date, account, status_l, "
          "received_at_l, dup_flag_l, _merge, match_flag")

SUMMARY_SELECT = """SELECT count(txn_id)::BIGINT AS total_processor_rows, count(external_id)::BIGINT AS total_ledger_rows,
  count_if(match_flag)::BIGINT AS matched_rows,
  round(100.0 * count_if(match_flag) / greatest(1, count(txn_id)), 2) AS match_rate_pct,
  count_if(NOT match_flag)::BIGINT AS exceptions_rows FROM r"""

REASONS_EXPR = """concat_ws(';',
  CASE WHEN external_id IS NULL THEN 'missing_in_ledger' END,
  CASE WHEN txn_id IS NULL THEN 'missing_in_processor' END,
  CASE WHEN coalesce(dup_flag_p, false) THEN 'duplicate_processor' END,
  CASE WHEN coalesce(dup_flag_l, false) THEN 'duplicate_ledger' END,
  CASE WHEN txn_id IS NOT NULL AND external_id IS NOT NULL AND NOT coalesce(currency_p = currency_l, false) THEN 'currency_mismatch' END,
  CASE WHEN txn_id IS NOT NULL AND external_id IS NOT NULL AND (settled_at IS NULL OR posting_date IS NULL) THEN 'missing_date' END,
  CASE WHEN txn_id IS NOT NULL AND external_id IS NOT NULL AND settled_at IS NOT NULL AND posting_date IS NOT NULL
       AND abs(epoch_us(settled_at) - epoch_us(posting_date)) // 86400000000 > 2 THEN 'date_out_of_window' END,
  CASE WHEN txn_id IS NOT NULL AND external_id IS NOT NULL AND NOT coalesce(abs(amount_p - amount_l) <= 0.05::DOUBLE, false) THEN 'amount_mismatch' END)"""

GAP = "abs(epoch_us(settled_at) - epoch_us(posting_date)) // 86400000000"

FINAL_SELECTS = {
    "reconcile_feeds": f"SELECT {R_COLS} FROM r",
    "reconciliation_summary": SUMMARY_SELECT,
    "matched_rows": f"SELECT {R_COLS} FROM r WHERE match_flag",
    "exception_rows": f"SELECT {R_COLS} FROM r WHERE NOT match_flag",
    "unmatched_processor": f"SELECT {R_COLS} FROM r WHERE NOT match_flag AND external_id IS NULL",
    "unmatched_ledger": f"SELECT {R_COLS} FROM r WHERE NOT match_flag AND txn_id IS NULL",
    "outcome_counts": "SELECT count_if(match_flag)::BIGINT AS matched, count_if(NOT match_flag)::BIGINT AS exceptions FROM r",
    "matched_by_pass": """SELECT 1 AS pass, count_if(match_flag AND _merge <> 'left_only')::BIGINT AS matched_rows FROM r
  UNION ALL SELECT 2, count_if(match_flag AND _merge = 'left_only')::BIGINT FROM r""",
    "match_rate_by_currency": """SELECT currency_p AS currency, count(*)::BIGINT AS processor_rows,
  count_if(match_flag)::BIGINT AS matched_rows, round(100.0 * count_if(match_flag) / count(*), 2) AS match_rate_pct
  FROM r WHERE txn_id IS NOT NULL GROUP BY currency_p""",
    "exceptions_by_merchant": """SELECT merchant, count(*)::BIGINT AS processor_rows, count_if(match_flag)::BIGINT AS matched_rows,
  count_if(NOT match_flag)::BIGINT AS exception_rows,
  coalesce(sum(CASE WHEN NOT match_flag THEN amount_p END), 0.0) AS exception_amount
  FROM r WHERE txn_id IS NOT NULL GROUP BY merchant""",
    "exceptions_by_user": """SELECT user_id_p AS user_id, count(*)::BIGINT AS exception_rows,
  coalesce(sum(amount_p), 0.0) AS exception_amount FROM r WHERE txn_id IS NOT NULL AND NOT match_flag GROUP BY user_id_p""",
    "daily_match_rate": """SELECT CAST(settled_at AS DATE) AS settle_day, count(*)::BIGINT AS processor_rows,
  count_if(match_flag)::BIGINT AS matched_rows, round(100.0 * count_if(match_flag) / count(*), 2) AS match_rate_pct
  FROM r WHERE txn_id IS NOT NULL GROUP BY 1""",
    "unreconciled_amount_by_currency": """SELECT currency_p AS currency, count(*)::BIGINT AS rows,
  coalesce(sum(amount_p), 0.0) AS amount, count_if(amount_p IS NULL)::BIGINT AS rows_without_amount
  FROM r WHERE NOT match_flag AND external_id IS NULL GROUP BY currency_p""",
    "posting_lag_distribution": """SELECT trunc((epoch_us(posting_date) - epoch_us(settled_at)) / 86400000000.0)::BIGINT AS lag_days,
  count(*)::BIGINT AS pairs FROM r WHERE match_flag GROUP BY 1""",
    "currency_mismatch_pairs": """SELECT txn_id, external_id, entry_id, currency_p, currency_l, amount_p, amount_l FROM r
  WHERE txn_id IS NOT NULL AND external_id IS NOT NULL AND currency_p IS NOT NULL AND currency_l IS NOT NULL
  AND currency_p <> currency_l""",
    "late_postings": f"""SELECT txn_id, external_id, entry_id, settled_at, posting_date, ({GAP})::BIGINT AS gap_days FROM r
  WHERE txn_id IS NOT NULL AND external_id IS NOT NULL AND settled_at IS NOT NULL AND posting_date IS NOT NULL
  AND {GAP} > 2""",
    "out_of_balance_pairs": """SELECT txn_id, external_id, entry_id, user_id_p, currency_p, currency_l, amount_p, amount_l,
  round(amount_p - amount_l, 2) AS amount_diff FROM r
  WHERE txn_id IS NOT NULL AND external_id IS NOT NULL AND amount_p IS NOT NULL AND amount_l IS NOT NULL
  AND abs(amount_p - amount_l) > 0.05::DOUBLE""",
    "exception_reasons": f"SELECT {R_COLS}, {REASONS_EXPR} AS exception_reasons FROM r WHERE NOT match_flag",
    "exception_reason_counts": f"""SELECT exception_reasons, count(*)::BIGINT AS n FROM
  (SELECT {REASONS_EXPR} AS exception_reasons FROM r WHERE NOT match_flag) GROUP BY 1""",
    "top_exception_reasons": f"""SELECT (row_number() OVER (ORDER BY n DESC, exception_reasons))::INTEGER AS rank, exception_reasons, n
  FROM (SELECT exception_reasons, count(*)::BIGINT AS n FROM
  (SELECT {REASONS_EXPR} AS exception_reasons FROM r WHERE NOT match_flag) GROUP BY 1)
  ORDER BY n DESC, exception_reasons LIMIT 5""",
    "exceptions_by_type": f"""SELECT exception_type, count(*)::BIGINT AS count FROM
  (SELECT unnest(string_split({REASONS_EXPR}, ';')) AS exception_type FROM r WHERE NOT match_flag)
  WHERE exception_type <> '' GROUP BY 1""",
    "ingest_processor_feed": """SELECT txn_id, user_id_p AS user_id, merchant, amount_p AS amount, currency_p AS currency,
  created_at, settled_at, status_p AS status, received_at_p AS received_at FROM p""",
    "ingest_ledger_feed": """SELECT entry_id, external_id, user_id_l AS user_id, amount_l AS amount, currency_l AS currency,
  posting_date, account, status_l AS status, received_at_l AS received_at FROM l""",
    "processor_duplicate_flags": """SELECT txn_id, user_id_p AS user_id, merchant, amount_p AS amount, currency_p AS currency,
  created_at, settled_at, status_p AS status, received_at_p AS received_at, dup_flag_p FROM pf""",
    "ledger_duplicate_flags": """SELECT entry_id, external_id, user_id_l AS user_id, amount_l AS amount, currency_l AS currency,
  posting_date, account, status_l AS status, received_at_l AS received_at, dup_flag_l FROM lf""",
    "id_match_join": "SELECT * FROM m1",
    "processor_leftovers": """SELECT txn_id, user_id_p, amount_p, currency_p, settled_at, round_even(amount_p * 100, 0) / 100 AS amt_round
  FROM m1 WHERE txn_id IS NOT NULL AND external_id IS NULL""",
    "ledger_leftovers": """SELECT external_id, user_id_l, amount_l, currency_l, posting_date, round_even(amount_l * 100, 0) / 100 AS amt_round
  FROM m1 WHERE external_id IS NOT NULL AND txn_id IS NULL""",
    "heuristic_candidates": """SELECT a.txn_id, b.external_id, b.user_id_l, b.amount_l, b.currency_l, b.posting_date,
  (abs(epoch_us(a.settled_at) - epoch_us(b.posting_date)) // 86400000000)::BIGINT AS gap_days
  FROM a JOIN b ON a.user_id_p = b.user_id_l AND a.currency_p = b.currency_l AND a.amt_round = b.amt_round
  WHERE abs(epoch_us(a.settled_at) - epoch_us(b.posting_date)) // 86400000000 <= 2""",
    "heuristic_choice": "SELECT txn_id, external_id, user_id_l, amount_l, currency_l, posting_date FROM choice",
    "duplicate_id_groups": """SELECT id, processor_rows, ledger_rows,
  CASE WHEN processor_rows > 0 AND ledger_rows > 0 THEN processor_rows * ledger_rows ELSE processor_rows + ledger_rows END AS pass1_rows
  FROM (SELECT coalesce(pc.id, lc.id) AS id, coalesce(pc.n, 0)::BIGINT AS processor_rows, coalesce(lc.n, 0)::BIGINT AS ledger_rows
        FROM (SELECT txn_id AS id, count(*) AS n FROM p WHERE txn_id IS NOT NULL GROUP BY 1) pc
        FULL OUTER JOIN (SELECT external_id AS id, count(*) AS n FROM l WHERE external_id IS NOT NULL GROUP BY 1) lc
        ON pc.id = lc.id)
  WHERE processor_rows > 1 OR ledger_rows > 1""",
    "control_totals_by_day": """SELECT coalesce(a.day, b.day) AS day, coalesce(a.currency, b.currency) AS currency,
  coalesce(a.n, 0)::BIGINT AS processor_rows, coalesce(a.amt, 0.0) AS processor_amount,
  coalesce(b.n, 0)::BIGINT AS ledger_rows, coalesce(b.amt, 0.0) AS ledger_amount,
  coalesce(a.amt, 0.0) - coalesce(b.amt, 0.0) AS difference
  FROM (SELECT CAST(settled_at AS DATE) AS day, currency_p AS currency, count(*) AS n, coalesce(sum(amount_p), 0.0) AS amt
        FROM p WHERE settled_at IS NOT NULL AND currency_p IS NOT NULL GROUP BY 1, 2) a
  FULL OUTER JOIN (SELECT CAST(posting_date AS DATE) AS day, currency_l AS currency, count(*) AS n, coalesce(sum(amount_l), 0.0) AS amt
        FROM l WHERE posting_date IS NOT NULL AND currency_l IS NOT NULL GROUP BY 1, 2) b
  ON a.day = b.day AND a.currency = b.currency""",
    "ledger_balance_by_account": """SELECT account, currency_l AS currency, status_l AS status, count(*)::BIGINT AS postings,
  coalesce(sum(amount_l), 0.0) AS total_amount, count_if(amount_l IS NULL)::BIGINT AS missing_amounts
  FROM l GROUP BY 1, 2, 3""",
    "user_balance_differences": """SELECT user_id, currency, processor_amount, ledger_amount, round(processor_amount - ledger_amount, 2) AS difference
  FROM (SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.currency, b.currency) AS currency,
               coalesce(a.amt, 0.0) AS processor_amount, coalesce(b.amt, 0.0) AS ledger_amount
        FROM (SELECT user_id_p AS user_id, currency_p AS currency, sum(coalesce(amount_p, 0.0)) AS amt FROM p
              WHERE user_id_p IS NOT NULL AND currency_p IS NOT NULL GROUP BY 1, 2) a
        FULL OUTER JOIN (SELECT user_id_l AS user_id, currency_l AS currency, sum(coalesce(amount_l, 0.0)) AS amt FROM l
              WHERE user_id_l IS NOT NULL AND currency_l IS NOT NULL GROUP BY 1, 2) b
        ON a.user_id = b.user_id AND a.currency = b.currency)
  WHERE round(processor_amount, 2) <> round(ledger_amount, 2)""",
}

def _picked(seed: int, key: str, rate: float) -> str:
    """DuckDB form of the hashed selector: first 8 hex digits of md5('seed:key') / 2^32 < rate."""
    return (f"coalesce(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0 < {rate}, false)")


P_TYPED = """txn_id, user_id_p AS user_id, merchant, amount_p AS amount, currency_p AS currency,
  created_at, settled_at, status_p AS status, received_at_p AS received_at"""

FINAL_SELECTS.update({
    "inject_duplicate_rows": f"""SELECT {P_TYPED} FROM p UNION ALL SELECT {P_TYPED} FROM p WHERE {_picked(42, 'txn_id', 0.02)}""",
    "withhold_payments": f"""SELECT txn_id, user_id_p AS user_id, merchant, amount_p AS amount, currency_p AS currency,
  created_at, settled_at, CASE WHEN {_picked(8, 'txn_id', 0.02)} THEN 'missing_test_only' ELSE status_p END AS status,
  received_at_p AS received_at FROM p""",
    "conflicting_resends": """SELECT txn_id, count(*)::BIGINT AS copies,
  count(DISTINCT (user_id, merchant, amount, currency, created_at, settled_at, status))::BIGINT AS versions,
  min(received_at) AS first_received, max(received_at) AS last_received,
  min(status ORDER BY status NULLS LAST) FILTER (WHERE received_at = mx) AS latest_status
  FROM (SELECT *, max(received_at) OVER (PARTITION BY txn_id) AS mx FROM processor_txns WHERE txn_id IS NOT NULL)
  GROUP BY txn_id
  HAVING count(DISTINCT (user_id, merchant, amount, currency, created_at, settled_at, status)) > 1""",
    "exact_duplicate_rows": """SELECT 'processor_txns' AS table_name, txn_id AS record_id, received_at, count(*)::BIGINT AS copies
  FROM processor_txns
  GROUP BY txn_id, user_id, merchant, amount, currency, created_at, settled_at, status, received_at HAVING count(*) > 1
  UNION ALL
  SELECT 'ledger_postings', entry_id, received_at, count(*)::BIGINT FROM ledger_postings
  GROUP BY entry_id, external_id, user_id, amount, currency, posting_date, account, status, received_at HAVING count(*) > 1""",
})

SETTING_SUMMARIES = {"reconcile_strict": (0.01, 1), "reconcile_loose": (0.10, 3)}


def presets_sql() -> str:
    parts = []
    for name, tol, win in (("default", 0.05, 2), ("strict", 0.01, 1), ("loose", 0.10, 3)):
        sel = SUMMARY_SELECT.replace("SELECT count(txn_id)", f"SELECT '{name}' AS preset, count(txn_id)", 1)
        parts.append(f"SELECT * FROM ({over_reconciled(sel, tol, win)})")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE preset IN (SELECT preset FROM rule_presets)"


def statements() -> dict[str, str]:
    out = {name: over_reconciled(sel) for name, sel in FINAL_SELECTS.items()}
    for name, (tol, win) in SETTING_SUMMARIES.items():
        out[name] = over_reconciled(SUMMARY_SELECT, tol, win)
    out["reconcile_presets"] = presets_sql()
    out["export_result_files"] = out["reconciliation_summary"]
    return out
