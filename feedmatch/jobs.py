"""Named reconciliation jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding ``processor_txns``,
``ledger_postings`` and ``rule_presets`` (parquet), and returns a DataFrame.
Jobs that also write outputs put them under the session's checkpoint folder
(see ``sources.workdir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.operators import faults, heuristic, quality
from feedmatch.operators.duplicates import flag_duplicates
from feedmatch.operators.id_pass import id_pass, id_pass_parts, key_stats
from feedmatch.operators.columns import suffix_ledger, suffix_processor
from feedmatch.plans import analysis, controls, rollforward, settings
from feedmatch.plans.reconcile import heuristic_choice as choose_postings
from feedmatch.plans.reconcile import heuristic_inputs, reconcile, summarize
from feedmatch.rules import DEFAULT, LOOSE, STRICT, Rules
from feedmatch.sources import sinks
from feedmatch.sources.feeds import (Dates, LEDGER, LEDGER_OPTIONAL, LEDGER_REQUIRED, PROCESSOR, PROCESSOR_OPTIONAL,
                                     PROCESSOR_REQUIRED, load_feeds, load_presets, read_raw, schema_report,
                                     table_path, type_ledger, type_processor)
from feedmatch.sources.workdir import job_dir, stored

TOLERANCE_GRID = (0.0, 0.01, 0.02, 0.05, 0.10, 0.25)
WINDOW_GRID = (0, 1, 2, 3, 5, 7)
TRAINING_RECORDS = 200_000  # processor records whose pairs the likelihood model learns from


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw(spark, table_path(folder, name))


def reconciled(spark: SparkSession, folder: str, rules: Rules = DEFAULT) -> DataFrame:
    p, l = load_feeds(spark, folder, rules.money)
    return reconcile(p, l, rules)


# Ingest and per-feed checks ------------------------------------------------------

def ingest_processor_feed(spark: SparkSession, folder: str) -> DataFrame:
    return type_processor(_raw(spark, folder, PROCESSOR))


def ingest_ledger_feed(spark: SparkSession, folder: str) -> DataFrame:
    return type_ledger(_raw(spark, folder, LEDGER))


def feed_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns absent and undocumented columns present, per feed."""
    rows = []
    for name, required, optional in ((PROCESSOR, PROCESSOR_REQUIRED, PROCESSOR_OPTIONAL),
                                     (LEDGER, LEDGER_REQUIRED, LEDGER_OPTIONAL)):
        missing, extra = schema_report(_raw(spark, folder, name).columns, required, optional)
        rows.append((name, ";".join(missing), ";".join(extra), not missing))
    return spark.createDataFrame(rows, "table_name string, missing_columns string, extra_columns string, ok boolean")


def processor_duplicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    return flag_duplicates(ingest_processor_feed(spark, folder), "txn_id", "dup_flag_p")


def ledger_duplicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    return flag_duplicates(ingest_ledger_feed(spark, folder), "external_id", "dup_flag_l")


def duplicate_id_groups(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    s = key_stats(p, l).where("_n_p > 1 or _n_l > 1")
    pairs = F.when((F.col("_n_p") > 0) & (F.col("_n_l") > 0), F.col("_n_p") * F.col("_n_l")) \
        .otherwise(F.col("_n_p") + F.col("_n_l"))
    return s.select(F.col("_key").alias("id"), F.col("_n_p").alias("processor_rows"),
                    F.col("_n_l").alias("ledger_rows"), pairs.alias("pass1_rows"))


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile(_raw(spark, folder, PROCESSOR), PROCESSOR).unionByName(
        quality.profile(_raw(spark, folder, LEDGER), LEDGER))


def quarantine_unreadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write quarantined raw rows to a quarantine table per feed and report them."""
    out = job_dir(spark, "quarantine")
    reports = []
    for name, processor, id_col in ((PROCESSOR, True, "txn_id"), (LEDGER, False, "entry_id")):
        q = sinks.stage(quality.quarantine(_raw(spark, folder, name), processor), f"{out}/{name}")
        reports.append(quality.quarantine_report(q, name, id_col))
    return reports[0].unionByName(reports[1])


def conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_resends(_raw(spark, folder, PROCESSOR))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_rows(_raw(spark, folder, PROCESSOR), PROCESSOR, "txn_id").unionByName(
        quality.exact_duplicate_rows(_raw(spark, folder, LEDGER), LEDGER, "entry_id"))


def control_totals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    pd_ = (p.where(F.col("settled_at").isNotNull() & F.col("currency").isNotNull())
           .groupBy(F.to_date("settled_at").alias("day"), "currency")
           .agg(F.count(F.lit(1)).alias("processor_rows"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("processor_amount")))
    ld = (l.where(F.col("posting_date").isNotNull() & F.col("currency").isNotNull())
          .groupBy(F.to_date("posting_date").alias("day"), "currency")
          .agg(F.count(F.lit(1)).alias("ledger_rows"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("ledger_amount")))
    j = pd_.join(ld, ["day", "currency"], "full_outer")
    return j.select("day", "currency",
                    F.coalesce("processor_rows", F.lit(0)).cast("bigint").alias("processor_rows"),
                    F.coalesce("processor_amount", F.lit(0.0)).alias("processor_amount"),
                    F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
                    F.coalesce("ledger_amount", F.lit(0.0)).alias("ledger_amount")) \
        .withColumn("difference", F.col("processor_amount") - F.col("ledger_amount"))


def user_balance_differences(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    def totals(df, name):
        return (df.where(F.col("user_id").isNotNull() & F.col("currency").isNotNull())
                .groupBy("user_id", "currency").agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias(name)))
    j = totals(p, "processor_amount").join(totals(l, "ledger_amount"), ["user_id", "currency"], "full_outer")
    j = j.select("user_id", "currency", F.coalesce("processor_amount", F.lit(0.0)).alias("processor_amount"),
                 F.coalesce("ledger_amount", F.lit(0.0)).alias("ledger_amount"))
    return (j.where(F.round("processor_amount", 2) != F.round("ledger_amount", 2))
            .withColumn("difference", F.round(F.col("processor_amount") - F.col("ledger_amount"), 2)))


def ledger_balance_by_account(spark: SparkSession, folder: str) -> DataFrame:
    l = ingest_ledger_feed(spark, folder)
    return l.groupBy("account", "currency", "status").agg(
        F.count(F.lit(1)).alias("postings"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count_if(F.col("amount").isNull()).alias("missing_amounts"))


# The reconciliation and its steps -------------------------------------------------

def id_match_join(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    return id_pass(p, l)


def _parts(spark: SparkSession, folder: str):
    p, l = load_feeds(spark, folder)
    return id_pass_parts(p, l)


def processor_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    return heuristic.processor_leftovers(_parts(spark, folder).left_only)


def ledger_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    return heuristic.ledger_leftovers(_parts(spark, folder).right_only)


def heuristic_candidates(spark: SparkSession, folder: str) -> DataFrame:
    a, b = heuristic_inputs(_parts(spark, folder), DEFAULT)
    return heuristic.candidates(a, b, DEFAULT.date_window)


def heuristic_choice(spark: SparkSession, folder: str) -> DataFrame:
    return choose_postings(_parts(spark, folder), DEFAULT)


def reconcile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return reconciled(spark, folder)


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(reconciled(spark, folder))


def reconcile_strict(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(reconciled(spark, folder, STRICT))


def reconcile_loose(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(reconciled(spark, folder, LOOSE))


def reconcile_decimal_money(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(reconciled(spark, folder, DEFAULT.with_(money="decimal")))


def reconcile_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    return reconciled(spark, folder, DEFAULT.with_(one_to_one=True))


def reconcile_null_safe_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reconciled(spark, folder, DEFAULT.with_(null_safe_keys=True))


def reconcile_presets(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    return settings.preset_summaries(p, l, load_presets(spark, folder))


def tolerance_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    grid = [(t, w) for t in TOLERANCE_GRID for w in WINDOW_GRID]
    return settings.summaries(p, l, grid).select("amount_tolerance", "date_window", "matched_rows",
                                                 "total_processor_rows", "match_rate_pct")


def verdict_changes_between_presets(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    named = [(n, r) for n, r in settings.presets_from_table(load_presets(spark, folder)) if n in ("strict", "loose")]
    per_txn = settings.matches_per_txn(p, l, [DEFAULT] + [r for _, r in named])
    changes = F.array(*[F.struct(F.lit(n).alias("preset"), F.col(f"_m{i + 1}").alias("matched_preset"))
                        for i, (n, _) in enumerate(named)])
    return (per_txn.select("txn_id", F.col("_m0").alias("matched_default"), F.explode(changes).alias("c"))
            .where(F.col("c.matched_preset") != F.col("matched_default"))
            .select("c.preset", "txn_id", "matched_default", "c.matched_preset"))


# Result sets and breakdowns -------------------------------------------------------

def matched_rows(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.matched(reconciled(spark, folder))


def exception_rows(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.exceptions(reconciled(spark, folder))


def unmatched_processor(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.unmatched_processor(reconciled(spark, folder))


def unmatched_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.unmatched_ledger(reconciled(spark, folder))


def exception_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.exception_reasons(reconciled(spark, folder))


def exception_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.exception_reason_counts(reconciled(spark, folder))


def top_exception_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.top_exception_reasons(reconciled(spark, folder))


def exceptions_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.exceptions_by_type(reconciled(spark, folder))


def out_of_balance_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.out_of_balance_pairs(reconciled(spark, folder))


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.outcome_counts(reconciled(spark, folder))


def currency_mismatch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.currency_mismatch_pairs(reconciled(spark, folder))


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.late_postings(reconciled(spark, folder))


def matched_by_pass(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.matched_by_pass(reconciled(spark, folder))


def match_rate_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.match_rate_by_currency(reconciled(spark, folder))


def exceptions_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.exceptions_by_merchant(reconciled(spark, folder))


def exceptions_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.exceptions_by_user(reconciled(spark, folder))


def daily_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.daily_match_rate(reconciled(spark, folder))


def unreconciled_amount_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.unreconciled_amount_by_currency(reconciled(spark, folder))


def posting_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.posting_lag_distribution(reconciled(spark, folder))


def unmatched_aging(spark: SparkSession, folder: str) -> DataFrame:
    p, l = load_feeds(spark, folder)
    as_of = p.select("received_at").unionByName(l.select("received_at")).select(F.max("received_at")).scalar()
    return analysis.unmatched_aging(reconcile(p, l), as_of)


def reused_ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    parts = _parts(spark, folder)
    used = (choose_postings(parts, DEFAULT).groupBy("external_id")
            .agg(F.count("txn_id").alias("times_used")))
    left = heuristic.ledger_leftovers(parts.right_only).groupBy("external_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    return used.join(left, "external_id", "left").select(
        "external_id", "times_used", F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.audit_sample(reconciled(spark, folder))


# Controls around the reconciliation ------------------------------------------------

def missing_transaction_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return controls.missing_transaction_numbers(*load_feeds(spark, folder))


def possible_double_charges(spark: SparkSession, folder: str) -> DataFrame:
    return controls.possible_double_charges(ingest_processor_feed(spark, folder))


def refunds_still_booked(spark: SparkSession, folder: str) -> DataFrame:
    return controls.refunds_still_booked(*load_feeds(spark, folder))


def reference_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return controls.reference_repairs(*load_feeds(spark, folder))


# Outputs --------------------------------------------------------------------------

def publish_result_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the result sets as tables in the warehouse, and count their rows."""
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/feedmatch_runs"
    tables = sinks.publish_tables(reconciled(spark, folder), "feedmatch_results", location)
    counts = [spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {t}")
              for name, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_result_files(spark: SparkSession, folder: str) -> DataFrame:
    paths = sinks.export_run(reconciled(spark, folder), job_dir(spark, "export"))
    return sinks.read_summary_json(spark, paths["summary"])


def saved_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Save the run's summary with its exceptions by type, and return the saved figures."""
    out = job_dir(spark, "summary")
    rows = sinks.stage(reconciled(spark, folder), f"{out}/reconciled")
    sinks.write_summary_json(sinks.with_exception_types(summarize(rows), rows), f"{out}/summary.json")
    return sinks.read_summary_figures(spark, f"{out}/summary.json")


REPORT_METRICS = (("Processor rows", "total_processor_rows"), ("Ledger rows", "total_ledger_rows"),
                  ("Matched rows", "matched_rows"), ("Match rate", "match_rate_pct"),
                  ("Exceptions", "exceptions_rows"))


def report_figures(summary: DataFrame) -> DataFrame:
    """The report's five labelled metrics; a missing key gives a null value."""
    rows = []
    for i, (label, key) in enumerate(REPORT_METRICS, start=1):
        c = F.col(key)
        value = F.format_string("%.2f%%", c) if key == "match_rate_pct" else c.cast("string")
        rows.append(F.struct(F.lit(i).alias("position"), F.lit(label).alias("metric"),
                             F.when(c.isNotNull(), value).alias("value")))
    return summary.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    return report_figures(export_result_files(spark, folder))


def _exported(rows: DataFrame, order: Column, name: str) -> DataFrame:
    """``rows`` in order, after they were written so to one CSV file."""
    rows = stored(rows, name)
    sinks.write_ordered_csv(rows, order, job_dir(rows.sparkSession, f"{name}-csv"))
    return rows.orderBy(order.asc_nulls_last())


def sorted_processor_export(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(ingest_processor_feed(spark, folder), F.col("txn_id"), "sorted-processor")


def sorted_ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(ingest_ledger_feed(spark, folder), F.col("external_id"), "sorted-ledger")


def ordered_exceptions_export(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(analysis.exceptions(reconciled(spark, folder)), F.coalesce("txn_id", "external_id"), "ordered-exceptions")


def reconcile_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled rows of feeds that also write dates day first; created_at stays text."""
    dates = Dates(("settled_at", "posting_date"), ("iso", "dd/MM/yyyy"))
    return reconcile(*load_feeds(spark, folder, dates=dates))


def month_end_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and open payments as the books stood at each month-end, and what changed."""
    return rollforward.month_end_rollforward(*load_feeds(spark, folder))


# Fault injection ------------------------------------------------------------------

def inject_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_duplicate_rows(ingest_processor_feed(spark, folder), **faults.DEFAULTS["inject_duplicate_rows"])


def withhold_payments(spark: SparkSession, folder: str) -> DataFrame:
    return faults.withhold_payments(ingest_processor_feed(spark, folder), **faults.DEFAULTS["withhold_payments"])


def derive_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return faults.derive_ledger(withhold_payments(spark, folder), **faults.DEFAULTS["derive_ledger"])


def rewrite_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    return faults.rewrite_external_ids(derive_ledger(spark, folder), **faults.DEFAULTS["rewrite_external_ids"])


def drift_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return faults.drift_amounts(rewrite_external_ids(spark, folder), **faults.DEFAULTS["drift_amounts"])


def delay_postings(spark: SparkSession, folder: str) -> DataFrame:
    return faults.delay_postings(drift_amounts(spark, folder), **faults.DEFAULTS["delay_postings"])


def fault_injected_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Write the faulted processor and ledger feeds with their parameters; return the ledger."""
    out = job_dir(spark, "fault_injection")
    p = sinks.stage(faults.faulted_processor(ingest_processor_feed(spark, folder)), f"{out}/{PROCESSOR}")
    l = sinks.stage(faults.faulted_ledger(p), f"{out}/{LEDGER}")
    sinks.write_params(spark, faults.DEFAULTS, f"{out}/params")
    return l


def fault_detection_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per planted fault kind: plants, plants that exceptions show for the right reason, and the rate."""
    out = job_dir(spark, "fault_detection")
    base = ingest_processor_feed(spark, folder)
    p = sinks.stage(faults.faulted_processor(base), f"{out}/{PROCESSOR}")
    l = sinks.stage(faults.faulted_ledger(p), f"{out}/{LEDGER}")
    return faults.detected_faults(faults.planted_faults(base), analysis.exception_reasons(reconcile(p, l)))


# Id graphs -----------------------------------------------------------------------

def transaction_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of ids linked by postings and by pass-two choices."""
    from feedmatch.operators.graph import components, with_sizes
    from feedmatch.sources.workdir import checkpoint_root
    checkpoint_root(spark)
    p, l = load_feeds(spark, folder)
    nodes = (p.select(F.col("txn_id").alias("id")).unionByName(l.select(F.col("external_id").alias("id")))
             .unionByName(l.select(F.col("entry_id").alias("id"))).where(F.col("id").isNotNull()))
    choice = choose_postings(id_pass_parts(p, l), DEFAULT)
    edges = (l.select(F.col("entry_id").alias("src"), F.col("external_id").alias("dst"))
             .unionByName(choice.select(F.col("txn_id").alias("src"), F.col("external_id").alias("dst"))))
    return with_sizes(components(nodes, edges))


def max_pair_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Largest one-to-one pairing of pass-two candidates whose posting reference is unique."""
    from feedmatch.operators.assignment import max_pairing
    a, b = heuristic_inputs(_parts(spark, folder), DEFAULT.with_(one_to_one=True))
    return max_pairing(a, b, DEFAULT.date_window)


# Scores -------------------------------------------------------------------------

def amount_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each processor payment's robust z-score of amount within its user and merchant."""
    from feedmatch.operators.scoring import amount_anomaly_scores as score
    return score(ingest_processor_feed(spark, folder))


def match_likelihood_model(spark: SparkSession, folder: str) -> DataFrame:
    """Pass-two candidates ranked by a model of how likely a pair is the same payment.

    The model is fitted on pairs with equal user, currency and cent amount within
    the window, as all candidates are: those with equal ids are positives, the
    others negatives.  They belong to about TRAINING_RECORDS processor records,
    drawn by a hash of txn_id.  Columns: txn_id, external_id,
    match_probability, rank among the record's candidates (1 = most likely),
    and held_out_auc of the model on a hashed fifth of the decided pairs.
    """
    from pyspark.sql import Window

    from feedmatch.functions.money import day_gap, round_cents
    from feedmatch.operators.scoring import match_likelihood
    p, l = load_feeds(spark, folder)
    parts = id_pass_parts(p, l)
    share = TRAINING_RECORDS / max(TRAINING_RECORDS, p.count())
    drawn = F.pmod(F.xxhash64("txn_id", F.lit("training")), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    ps = suffix_processor(p).where(drawn).withColumn("amt_round", round_cents(F.col("amount_p")))
    ls = suffix_ledger(l).withColumn("amt_round", round_cents(F.col("amount_l")))
    blocked = heuristic.candidates(ps, ls, DEFAULT.date_window).where(F.col("txn_id") != F.col("external_id"))
    blocked = blocked.join(ps.select("txn_id", "amount_p", "settled_at", "user_id_p").dropDuplicates(["txn_id"]),
                           "txn_id")
    a, b = heuristic_inputs(parts, DEFAULT)
    cands = heuristic.candidates(a, b, DEFAULT.date_window).join(
        a.select("txn_id", "amount_p", "settled_at", "user_id_p"), "txn_id")
    alike = ((F.col("user_id_p") == F.col("user_id_l")) & (F.col("currency_p") == F.col("currency_l"))
             & (round_cents(F.col("amount_p")) == round_cents(F.col("amount_l")))
             & (day_gap(F.col("settled_at"), F.col("posting_date")) <= DEFAULT.date_window))
    scored, auc = match_likelihood(parts.both.where(drawn & alike), blocked, cands)
    rank = F.row_number().over(Window.partitionBy("txn_id").orderBy(F.col("match_probability").desc(), "external_id"))
    return scored.select("*", rank.alias("rank"), F.lit(float(auc)).alias("held_out_auc"))


# Sketches -------------------------------------------------------------------------

def approx_distinct_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    p = ingest_processor_feed(spark, folder).where(F.col("user_id").isNotNull() & F.col("settled_at").isNotNull())
    return p.groupBy(F.to_date("settled_at").alias("settle_day")).agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    p = ingest_processor_feed(spark, folder).where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 20000)
    return p.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "currency", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
