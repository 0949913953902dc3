-- Reconciled rows of processor_txns against ledger_postings, written for DuckDB
-- as an independent statement of the reconciliation rules.  Placeholders:
-- ${tolerance} (amount tolerance, a double) and ${window} (date window in days).
-- The named steps (p, l, pf, lf, m1, a, b, cand, choice, m2, r) can be reused by
-- replacing the final SELECT.
WITH
p AS (
  SELECT
    CASE WHEN txn_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE txn_id END AS txn_id,
    CASE WHEN user_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE user_id END AS user_id_p,
    CASE WHEN merchant IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE merchant END AS merchant,
    CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN try_cast(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount_p,
    CASE WHEN currency IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE currency END AS currency_p,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at,
    CASE WHEN regexp_full_match(settled_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN try_cast(replace(settled_at, 'T', ' ') AS TIMESTAMP) END AS settled_at,
    CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE status END AS status_p,
    received_at AS received_at_p
  FROM processor_txns
),
l AS (
  SELECT
    CASE WHEN entry_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE entry_id END AS entry_id,
    CASE WHEN external_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE external_id END AS external_id,
    CASE WHEN user_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE user_id END AS user_id_l,
    CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN try_cast(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount_l,
    CASE WHEN currency IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE currency END AS currency_l,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN try_cast(replace(posting_date, 'T', ' ') AS TIMESTAMP) END AS posting_date,
    CASE WHEN account IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE account END AS account,
    CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE status END AS status_l,
    received_at AS received_at_l
  FROM ledger_postings
),
pf AS (SELECT *, count(*) OVER (PARTITION BY txn_id) > 1 AS dup_flag_p, 1 AS _p FROM p),
lf AS (SELECT *, count(*) OVER (PARTITION BY external_id) > 1 AS dup_flag_l, 1 AS _l FROM l),
m1 AS (
  SELECT pf.txn_id, pf.user_id_p, pf.merchant, pf.amount_p, pf.currency_p, pf.created_at, pf.settled_at,
         pf.status_p, pf.received_at_p, pf.dup_flag_p,
         lf.entry_id, lf.external_id, lf.user_id_l, lf.amount_l, lf.currency_l, lf.posting_date, lf.account,
         lf.status_l, lf.received_at_l, lf.dup_flag_l,
         CASE WHEN pf._p IS NOT NULL AND lf._l IS NOT NULL THEN 'both'
              WHEN pf._p IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS _merge
  FROM pf FULL OUTER JOIN lf ON pf.txn_id = lf.external_id
),
a AS (
  SELECT txn_id, user_id_p, currency_p, settled_at, round_even(amount_p * 100, 0) / 100 AS amt_round
  FROM m1 WHERE _merge = 'left_only' AND txn_id IS NOT NULL AND NOT dup_flag_p
),
b AS (
  SELECT external_id, user_id_l, amount_l, currency_l, posting_date, round_even(amount_l * 100, 0) / 100 AS amt_round
  FROM m1 WHERE _merge = 'right_only' AND external_id IS NOT NULL
),
cand AS (
  SELECT a.txn_id, b.external_id, b.user_id_l, b.amount_l, b.currency_l, b.posting_date,
         row_number() OVER (PARTITION BY a.txn_id ORDER BY b.external_id, b.posting_date, b.amount_l) AS rn
  FROM a JOIN b ON a.user_id_p = b.user_id_l AND a.currency_p = b.currency_l AND a.amt_round = b.amt_round
  WHERE abs(epoch_us(a.settled_at) - epoch_us(b.posting_date)) // 86400000000 <= ${window}
),
choice AS (SELECT * FROM cand WHERE rn = 1),
m2 AS (
  SELECT m1.txn_id, m1.user_id_p, m1.merchant, m1.amount_p, m1.currency_p, m1.created_at, m1.settled_at,
         m1.status_p, m1.received_at_p, m1.dup_flag_p, m1.entry_id,
         coalesce(m1.external_id, c.external_id) AS external_id,
         coalesce(m1.user_id_l, c.user_id_l) AS user_id_l,
         coalesce(m1.amount_l, c.amount_l) AS amount_l,
         coalesce(m1.currency_l, c.currency_l) AS currency_l,
         coalesce(m1.posting_date, c.posting_date) AS posting_date,
         m1.account, m1.status_l, m1.received_at_l, m1.dup_flag_l, m1._merge
  FROM m1 LEFT JOIN choice c ON m1._merge = 'left_only' AND m1.txn_id = c.txn_id
),
r AS (
SELECT *,
  coalesce(txn_id IS NOT NULL AND external_id IS NOT NULL AND currency_p = currency_l
           AND settled_at IS NOT NULL AND posting_date IS NOT NULL
           AND abs(epoch_us(settled_at) - epoch_us(posting_date)) // 86400000000 <= ${window}
           AND abs(amount_p - amount_l) <= ${tolerance}::DOUBLE
           AND NOT coalesce(dup_flag_p, false) AND NOT coalesce(dup_flag_l, false), false) AS match_flag
FROM m2
)
SELECT * FROM r
