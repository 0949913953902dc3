"""Dates in several notations, ordered exports, published tables and runs from file to file.  All rows are made up for the tests."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from feedmatch import cli
from feedmatch.functions.parsing import timestamp_in_formats
from feedmatch.plans.reconcile import reconcile
from feedmatch.sources import sinks
from feedmatch.sources.feeds import Dates, load_feeds, type_ledger, type_processor
from tests.feeds import frames, lrow, prow
from tests.frames import rows_of_spark, same_multiset

DAY_FIRST = Dates(("settled_at", "posting_date"), ("iso", "dd/MM/yyyy"))


def test_the_first_format_that_fits_the_whole_text_counts(spark):
    day = datetime.datetime
    texts = {
        "03/04/2025": day(2025, 4, 3), "2025-04-03": day(2025, 4, 3), "2025-04-03T01:02:03.5": day(2025, 4, 3, 1, 2, 3, 500000), "31/02/2025": None,
        " 03/04/2025": None, "03/04/2025\n": None, "3/4/2025": None, "03/04/25": None, "03/13/2025": None, "20250403 0506": day(2025, 4, 3, 5, 6), "03.04.2025": None, "": None, None: None}
    rows = spark.createDataFrame([(x,) for x in texts], "x string")
    found = rows.select("x", timestamp_in_formats(F.col("x"), ["iso", "dd/MM/yyyy", "yyyyMMdd HHmm"]).alias("at")).collect()
    assert {x.x: x.at for x in found} == texts
    for wrong in ("dd/MM", "d/M/yyyy", "dd/MM/yyyy dd", "dd MMM yyyy"):
        with pytest.raises(ValueError, match="not a date format"):
            rows.select(timestamp_in_formats(F.col("x"), [wrong]))


def test_day_first_dates_serve_both_passes(spark):
    p, l = frames(spark, [prow("a", settled="03/04/2025"), prow("b", settled="05/04/2025"), prow("c", settled="31/02/2025")],
                  [lrow("a", posting="2025-04-04"), lrow("z", posting="06/04/2025"), lrow("c", posting="01/03/2025")])
    rows = {x.txn_id: x for x in reconcile(type_processor(p, dates=DAY_FIRST), type_ledger(l, dates=DAY_FIRST)).collect()}
    assert [rows[x].match_flag for x in "abc"] == [True, True, False]
    assert (rows["b"].external_id, rows["a"].created_at, rows["c"].settled_at) == ("z", "03/04/2025", None)
    with pytest.raises(ValueError, match="settled_at"):
        type_processor(p, dates=Dates(("posting_date",)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_iso_alone_gives_the_usual_rows(spark, data_root, folder):
    given = Dates(("settled_at", "posting_date"))
    usual, found = (reconcile(*load_feeds(spark, f"{data_root}/{folder}", dates=dates)).drop("created_at") for dates in (Dates(), given))
    assert same_multiset(rows_of_spark(usual), rows_of_spark(found))


def test_ordered_export_is_one_file_sorted_by_many_tasks(spark, tmp_path):
    rows = [(f"id{k * 7919 % 5000:04d}" if k % 50 else None, 'line\n"break", é\\' if k % 3 else None) for k in range(5000)]
    frame = spark.createDataFrame(rows, "`the,id` string, b string").repartition(6)
    sinks.write_ordered_csv(frame, F.col("the,id"), str(tmp_path / "out"))
    (file,) = [x for x in glob.glob(f"{tmp_path}/out/**", recursive=True) if x.endswith(".csv")]
    found = [tuple(x) for x in sinks.read_csv(spark, file, frame.schema).collect()]
    assert same_multiset(found, rows) and [x[0] for x in found] == sorted((x[0] for x in rows), key=lambda x: (x is None, x or ""))
    sinks.write_ordered_csv(frame.limit(0), F.col("the,id"), str(tmp_path / "none"))
    assert open(f"{tmp_path}/none/part-00000.csv").read() == '"the,id",b\n'


def test_tables_stay_readable_when_a_run_stops_halfway(spark, tmp_path, monkeypatch):
    p, l = frames(spark, [prow("a"), prow("b")], [lrow("a")])
    rows = reconcile(type_processor(p), type_ledger(l))
    tables = sinks.publish_tables(rows, "published", str(tmp_path / "runs"))
    sizes = lambda: {name: spark.table(table).count() for name, table in tables.items()}
    first = {"matched": 1, "exceptions": 1, "unmatched_processor": 1, "unmatched_ledger": 0}
    assert sizes() == first
    with monkeypatch.context() as broken:
        broken.setitem(sinks.analysis.RESULT_SETS, "unmatched_ledger", lambda x: x.select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            sinks.publish_tables(rows.unionByName(rows), "published", str(tmp_path / "runs"))
    assert sizes() == first
    sinks.publish_tables(rows.unionByName(rows), "published", str(tmp_path / "runs"))
    assert sizes() == {x: 2 * n for x, n in first.items()}
    sinks.publish_tables(rows.withColumn("branch", F.lit("x")), "published", str(tmp_path / "runs"))
    assert sizes() == first and "branch" in spark.table("published.matched").columns


def test_csv_feeds_keep_their_own_columns_in_all_result_sets(spark, tmp_path):
    note = ' "Müller\\", \r\n\tline two '
    p, l = frames(spark, [prow("a", amount="0.1"), prow("b")], [lrow("a", amount="0.1"), lrow("d")])
    p, l = p.withColumns({"note": F.lit(note), "till.no": F.lit("7")}), l.withColumns({"note": F.col("entry_id"), "branch": F.lit("north")})
    for feed, name in ((p, "p"), (l, "l")):
        sinks.write_csv(feed, str(tmp_path / f"{name}.csv"))
    cli.run(spark, str(tmp_path / "p.csv"), str(tmp_path / "l.csv"), str(tmp_path / "out"))
    expected = reconcile(type_processor(p), type_ledger(l))
    for name, select in sinks.analysis.RESULT_SETS.items():
        found = sinks.read_result_set(spark, str(tmp_path / "out"), name)
        assert found.dtypes == expected.dtypes
        assert {"note_p", "note_l", "till.no", "branch"} <= set(found.columns)
        assert same_multiset(rows_of_spark(found), rows_of_spark(select(expected)))
    assert sinks.read_result_set(spark, str(tmp_path / "out"), "matched").first().note_p == note


def test_result_sets_can_be_written_compressed(spark, tmp_path):
    p, l = frames(spark, [prow(f"t{k}", merchant='Café, "A"\nB') for k in range(500)], [lrow(f"t{k}") for k in range(0, 500, 2)])
    rows, sizes = {}, {}
    for kind in ("none", "gzip"):
        sinks.export_run(reconcile(type_processor(p), type_ledger(l)), f"{tmp_path}/{kind}", kind)
        rows[kind] = [x for name in ("matched", "exceptions") for x in rows_of_spark(sinks.read_result_set(spark, f"{tmp_path}/{kind}", name))]
        sizes[kind] = sum(os.path.getsize(x) for x in glob.glob(f"{tmp_path}/{kind}/*/*.csv*"))
    assert len(rows["gzip"]) == 500 and same_multiset(rows["none"], rows["gzip"])
    assert sizes["gzip"] < sizes["none"] / 3
