"""Fault injection: plant known faults in an existing feed to test the controls.

Each operator selects rows with a hashed selector (``functions.selectors``): a
deterministic function of the row's key, so a rerun or a recomputed task makes
the same choice, and every copy of a key is treated alike.  Rates and seeds are
parameters; the defaults plant roughly the fault mix the controls are meant to
catch.  All operators are narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.functions.money import rate_pct, round_cents
from feedmatch.functions.selectors import key_hash, key_mod, selected
from feedmatch.sources.feeds import LEDGER_COLUMNS, PROCESSOR_COLUMNS

WITHHELD = "missing_test_only"
# Ledger accounts assigned by h mod 3, and amount shifts applied by h mod 3.
ACCOUNTS = ("Cash", "Clearing", "Fees")
DRIFTS = (-0.03, 0.03, 0.05)

DEFAULTS = {
    "inject_duplicate_rows": {"rate": 0.02, "seed": 42, "key": "txn_id"},
    "withhold_payments": {"rate": 0.02, "seed": 8, "key": "txn_id"},
    "derive_ledger": {"seed": 9, "key": "txn_id"},
    "rewrite_external_ids": {"rate": 0.03, "seed": 56, "key": "external_id"},
    "drift_amounts": {"rate": 0.02, "seed": 61, "key": "external_id"},
    "delay_postings": {"rate": 0.03, "seed": 64, "key": "external_id"},
    "duplicate_postings": {"rate": 0.01, "seed": 81, "key": "external_id"},
}


def inject_duplicate_rows(feed: DataFrame, rate: float = 0.02, seed: int = 42, key: str = "txn_id") -> DataFrame:
    """Every row, plus one exact copy of each selected row."""
    return feed.unionByName(feed.where(selected(F.col(key), seed, rate)))


def withhold_payments(p: DataFrame, rate: float = 0.02, seed: int = 8, key: str = "txn_id") -> DataFrame:
    """Mark selected processor rows as never posted (status ``missing_test_only``)."""
    status = F.when(selected(F.col(key), seed, rate), F.lit(WITHHELD)).otherwise(F.col("status"))
    return p.select(*[status.alias("status") if c == "status" else F.col(c) for c in p.columns])


def derive_ledger(p: DataFrame, seed: int = 9, key: str = "txn_id") -> DataFrame:
    """One clean posting per processor row that has a txn_id and was not withheld.

    The posting lag (0 or 1 day) and the account come from h(txn_id).  entry_id
    is ``L`` plus the row's position in the input, which is distinct per output
    row (copies included) and stable for a given input layout.
    """
    rows = p.where(F.col(key).isNotNull() & ~F.col("status").eqNullSafe(F.lit(WITHHELD)))
    h = key_hash(F.col(key), seed)
    accounts = F.array(*[F.lit(a) for a in ACCOUNTS])
    return rows.select(
        F.format_string("L%012d", F.monotonically_increasing_id()).alias("entry_id"),
        F.col(key).alias("external_id"), "user_id", "amount", "currency",
        F.timestamp_add("DAY", F.pmod(h, F.lit(2)), F.col("settled_at")).alias("posting_date"),
        F.element_at(accounts, (F.pmod(h, F.lit(3)) + 1).cast("int")).alias("account"),
        F.lit("posted").alias("status"), "received_at")


def rewrite_external_ids(l: DataFrame, rate: float = 0.03, seed: int = 56, key: str = "external_id") -> DataFrame:
    """Prefix selected references with ``EXT`` so they no longer match by id."""
    new = F.when(selected(F.col(key), seed, rate), F.concat(F.lit("EXT"), F.col("external_id"))) \
        .otherwise(F.col("external_id"))
    return l.select(*[new.alias(c) if c == "external_id" else F.col(c) for c in l.columns])


def drift_amounts(l: DataFrame, rate: float = 0.02, seed: int = 61, key: str = "external_id",
                  deltas: tuple[float, ...] = DRIFTS) -> DataFrame:
    """Shift selected amounts by one of ``deltas`` (chosen by h mod n) and round to cents."""
    d = F.element_at(F.array(*[F.lit(x) for x in deltas]), (key_mod(F.col(key), seed, len(deltas)) + 1).cast("int"))
    new = F.when(selected(F.col(key), seed, rate), round_cents(F.col("amount") + d)).otherwise(F.col("amount"))
    return l.select(*[new.alias(c) if c == "amount" else F.col(c) for c in l.columns])


def delay_postings(l: DataFrame, rate: float = 0.03, seed: int = 64, key: str = "external_id",
                   base_days: int = 3, spread: int = 3) -> DataFrame:
    """Push selected posting dates ``base_days + h mod spread`` days later."""
    days = F.lit(base_days) + key_mod(F.col(key), seed, spread)
    new = F.when(selected(F.col(key), seed, rate), F.timestamp_add("DAY", days, F.col("posting_date"))) \
        .otherwise(F.col("posting_date"))
    return l.select(*[new.alias(c) if c == "posting_date" else F.col(c) for c in l.columns])


def faulted_processor(p: DataFrame) -> DataFrame:
    """Processor side of the fault-injected pair: duplicates, then withheld payments."""
    d = DEFAULTS
    return withhold_payments(inject_duplicate_rows(p, **d["inject_duplicate_rows"]), **d["withhold_payments"])


def faulted_ledger(p_faulted: DataFrame) -> DataFrame:
    """Ledger side: derive, rewrite ids, drift amounts, delay postings, then duplicate postings."""
    d = DEFAULTS
    l = derive_ledger(p_faulted, **d["derive_ledger"])
    l = rewrite_external_ids(l, **d["rewrite_external_ids"])
    l = drift_amounts(l, **d["drift_amounts"])
    l = delay_postings(l, **d["delay_postings"])
    return inject_duplicate_rows(l, **d["duplicate_postings"]).select(*LEDGER_COLUMNS)


def planted_faults(p: DataFrame) -> DataFrame:
    """Per processor txn_id, which faults the default injection plants on its trail.

    Recomputed from the selectors alone (no join with the faulted feeds):
    columns txn_id, ext_id (the reference the ledger carries) and one boolean per
    fault kind.
    """
    d = DEFAULTS
    t = F.col("txn_id")
    ext = F.when(selected(t, d["rewrite_external_ids"]["seed"], d["rewrite_external_ids"]["rate"]),
                 F.concat(F.lit("EXT"), t)).otherwise(t)
    withheld = selected(t, d["withhold_payments"]["seed"], d["withhold_payments"]["rate"])
    rows = p.where(t.isNotNull()).select("txn_id").distinct().select("txn_id", ext.alias("ext_id"), withheld.alias("w"))
    e = F.col("ext_id")
    return rows.select(
        "txn_id", "ext_id",
        selected(t, d["inject_duplicate_rows"]["seed"], d["inject_duplicate_rows"]["rate"]).alias("duplicate_processor"),
        F.col("w").alias("withheld_payment"),
        (~F.col("w") & (e != t)).alias("changed_reference"),
        (~F.col("w") & selected(e, d["drift_amounts"]["seed"], d["drift_amounts"]["rate"])).alias("amount_drift"),
        (~F.col("w") & selected(e, d["delay_postings"]["seed"], d["delay_postings"]["rate"])).alias("delayed_posting"),
        (~F.col("w") & selected(e, d["duplicate_postings"]["seed"], d["duplicate_postings"]["rate"])).alias("duplicate_ledger"),
    )


#: The reason code by which an exception shows each kind of fault.
FAULT_REASONS = {"duplicate_processor": "duplicate_processor", "withheld_payment": "missing_in_ledger",
                 "changed_reference": "missing_in_ledger", "amount_drift": "amount_mismatch",
                 "delayed_posting": "date_out_of_window", "duplicate_ledger": "duplicate_ledger"}


def detected_faults(plants: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Per kind of fault: plants, those flagged for the reason that belongs to it, and the percentage.

    ``exceptions`` has txn_id, external_id and exception_reasons.  A payment's own
    rows count, and so do rows of its posting that found no payment.
    """
    codes = (exceptions.select(F.coalesce("txn_id", "external_id").alias("id"), F.col("txn_id").isNotNull().alias("paid"),
                               F.explode(F.split("exception_reasons", ";")).alias("code"))
             .groupBy("id", "paid").agg(F.collect_set("code").alias("codes")))
    of_payment = codes.where("paid").select(F.col("id").alias("txn_id"), F.col("codes").alias("p_codes"))
    of_posting = codes.where("not paid").select(F.col("id").alias("ext_id"), F.col("codes").alias("l_codes"))
    trails = plants.join(of_payment, "txn_id", "left").join(of_posting, "ext_id", "left")
    none = F.array().cast("array<string>")
    found = F.concat(F.coalesce("p_codes", none), F.coalesce("l_codes", none))
    counts = trails.agg(*[F.count_if(F.col(k)).alias(f"p_{k}") for k in FAULT_REASONS],
                        *[F.count_if(F.col(k) & F.array_contains(found, code)).alias(f"f_{k}") for k, code in FAULT_REASONS.items()])
    rows = [F.struct(F.lit(k).alias("fault_kind"), F.col(f"p_{k}").alias("planted"), F.col(f"f_{k}").alias("flagged"),
                     rate_pct(F.col(f"f_{k}"), F.col(f"p_{k}")).alias("flagged_pct")) for k in FAULT_REASONS]
    return counts.select(F.inline(F.array(*rows)))
