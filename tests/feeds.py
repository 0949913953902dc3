"""Small hand-written feeds for the edge-case tests.

Every id, user and amount below is made up for the tests.
"""

from __future__ import annotations

import datetime
import glob
import os

P_SCHEMA = ("txn_id string, user_id string, merchant string, amount string, currency string, created_at string, "
            "settled_at string, status string, received_at timestamp_ntz")
L_SCHEMA = ("entry_id string, external_id string, user_id string, amount string, currency string, "
            "posting_date string, account string, status string, received_at timestamp_ntz")

ARRIVED = datetime.datetime(2025, 5, 3, 12, 0, 0)


def prow(txn_id, amount="10.00", settled="2025-05-01", user="U1", currency="USD", merchant="M", status="settled",
         received=ARRIVED):
    return (txn_id, user, merchant, amount, currency, settled, settled, status, received)


def lrow(external_id, amount="10.00", posting="2025-05-01", user="U1", currency="USD", entry_id=None,
         account="Clearing", status="posted", received=ARRIVED):
    return (entry_id or f"L-{external_id}", external_id, user, amount, currency, posting, account, status, received)


def frames(spark, p_rows, l_rows):
    return spark.createDataFrame(p_rows, P_SCHEMA), spark.createDataFrame(l_rows, L_SCHEMA)


def land(df, folder, number):
    """Put rows into a landing folder as its file ``number`` in order of arrival."""
    made = f"{folder}-made-{number}"
    df.coalesce(1).write.parquet(made)
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/{number}.parquet"
    os.link(glob.glob(f"{made}/*.parquet")[0], target)
    os.utime(target, (1_700_000_000 + number,) * 2)
