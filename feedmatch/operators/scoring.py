"""Scores learned from the feeds themselves.

``amount_anomaly_scores``: how unusual a payment's amount is for its user and
merchant, as a robust z-score: |amount - median| / (1.4826 * MAD), where the
median and the median absolute deviation come from the same (user, merchant)
group.  Medians are approximate-percentile sketches, which aggregate
partially on each task, so a hot user costs one sketch per task.  Groups with
too few rows, or no spread, fall back to the user's, then the whole feed's,
statistics.

``match_likelihood``: a logistic model of whether a candidate pair (same user
and currency, posting within the window) is the same payment, trained on pairs
the id pass decided (id equal means same payment), and used to rank pass-two
candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAD_SCALE = 1.4826
MIN_GROUP = 5
ACCURACY = 10000


def _stats(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    med = rows.groupBy(*keys).agg(F.percentile_approx("amount", 0.5, ACCURACY).alias(f"{prefix}_median"),
                                  F.count(F.lit(1)).alias(f"{prefix}_rows"))
    dev = rows.join(med, keys).groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("amount") - F.col(f"{prefix}_median")), 0.5, ACCURACY).alias(f"{prefix}_mad"))
    return med.join(dev, keys)


def amount_anomaly_scores(p: DataFrame) -> DataFrame:
    rows = p.where(F.col("amount").isNotNull()).select("txn_id", "user_id", "merchant", "amount", "settled_at")
    um = _stats(rows.where(F.col("user_id").isNotNull() & F.col("merchant").isNotNull()), ["user_id", "merchant"], "g")
    u = _stats(rows.where(F.col("user_id").isNotNull()), ["user_id"], "u")
    a_med = rows.select(F.percentile_approx("amount", 0.5, ACCURACY)).scalar()
    a_mad = rows.select(F.percentile_approx(F.abs(F.col("amount") - a_med), 0.5, ACCURACY)).scalar()
    j = rows.join(um, ["user_id", "merchant"], "left").join(u, ["user_id"], "left")
    use_g = (F.col("g_rows") >= MIN_GROUP) & (F.col("g_mad") > 0)
    use_u = (F.col("u_rows") >= MIN_GROUP) & (F.col("u_mad") > 0)
    median = F.when(use_g, F.col("g_median")).when(use_u, F.col("u_median")).otherwise(a_med)
    mad = F.when(use_g, F.col("g_mad")).when(use_u, F.col("u_mad")).otherwise(a_mad)
    basis = F.when(use_g, F.lit("user_merchant")).when(use_u, F.lit("user")).otherwise(F.lit("feed"))
    score = F.abs(F.col("amount") - median) / (F.lit(MAD_SCALE) * F.greatest(mad, F.lit(0.01)))
    return j.select("txn_id", "user_id", "merchant", "amount", "settled_at", basis.alias("basis"),
                    median.alias("typical_amount"), score.alias("anomaly_score"))


def _pair_features(df: DataFrame) -> DataFrame:
    lag = F.timestamp_diff("HOUR", F.col("settled_at"), F.col("posting_date")) / F.lit(24.0)
    return df.select("*", F.abs(F.col("amount_p") - F.col("amount_l")).alias("f_amount_gap"),
                     F.abs(lag).alias("f_abs_lag_days"), lag.alias("f_lag_days"),
                     (F.col("user_id_p") == F.col("user_id_l")).cast("double").alias("f_same_user"))


FEATURES = ("f_amount_gap", "f_abs_lag_days", "f_lag_days", "f_same_user")


def match_likelihood(pass1_both: DataFrame, blocked_pairs: DataFrame, candidates: DataFrame, seed: int = 11):
    """Fit on decided pairs, report held-out AUC, and score candidate pairs.

    ``pass1_both``: id-paired rows (label 1).  ``blocked_pairs``: pairs with the
    same user, currency and cent amount inside the window whose ids differ
    (label 0).  Both carry amount_p, amount_l, settled_at, posting_date,
    user_id_p, user_id_l.  Returns (scored candidates, held-out AUC column frame).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    cols = ["txn_id", "external_id", "amount_p", "amount_l", "settled_at", "posting_date", "user_id_p", "user_id_l"]
    labelled = (pass1_both.select(*cols, F.lit(1.0).alias("label"))
                .unionByName(blocked_pairs.select(*cols, F.lit(0.0).alias("label"))))
    feats = _pair_features(labelled).na.drop(subset=list(FEATURES))
    held_out = F.pmod(F.xxhash64("txn_id", "external_id", F.lit(seed)), F.lit(5)) == 0
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = assemble.transform(feats.where(~held_out))
    test = assemble.transform(feats.where(held_out))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    scored = model.transform(assemble.transform(_pair_features(candidates).na.fill(0.0, subset=list(FEATURES))))
    from pyspark.ml.functions import vector_to_array
    out = scored.select("txn_id", "external_id", vector_to_array("probability")[1].alias("match_probability"))
    return out, auc
