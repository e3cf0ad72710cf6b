"""Load, merge, backfill and streaming jobs: laws, reruns and restarts."""

import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_tables
from weekledger.params import ReportParams
from weekledger.plans import backfill, baskets, business, visits
from weekledger.sources import fact_load, merge
from weekledger.sources.tables import SchemaMismatch, read_table
from weekledger.streaming.daily_sales import COLUMNS, INVOICE, daily_center_sales, read_daily_sales, run_daily_sales_stream
from weekledger.streaming.lines import upsert_by_week
from weekledger.streaming.week_to_date import read_week_to_date, region_week_figures, run_week_to_date_stream
from weekledger.functions.filters import center_scope

D = Decimal


def test_fact_load_law_and_rerun(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    fact, quarantine = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    fact_load.load_fact(spark, folder, fact, quarantine, partitions=4)
    raw = read_table(spark, folder, "revenue_lines")
    keys = raw.select("invoice_no", "line_no").distinct().count()
    clean = fact_load.read_fact(spark, fact)
    q = spark.read.parquet(quarantine)
    assert clean.count() + q.count() == keys
    assert clean.select("invoice_no", "line_no").distinct().count() == clean.count()
    assert clean.columns == fact_load.FACT_COLUMNS
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {fact_load.UNKNOWN_CENTER}
    first = clean.collect()
    fact_load.load_fact(spark, folder, fact, quarantine, partitions=4)
    again = fact_load.read_fact(spark, fact)
    assert again.count() == len(first) and again.exceptAll(spark.createDataFrame(first, again.schema)).count() == 0
    months = {p for p in os.listdir(fact) if p.startswith("payment_month=")}
    assert len(months) > 12


def test_fact_load_quarantines_unknown_centers(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), lines=[
        dict(invoice_no=1, center_id=1), dict(invoice_no=2, center_id=99), dict(invoice_no=2, center_id=99)])
    fact_load.load_fact(spark, folder, str(tmp_path / "f"), str(tmp_path / "q"))
    assert [r.invoice_no for r in fact_load.read_fact(spark, str(tmp_path / "f")).collect()] == [1]
    q = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [(r.invoice_no, r.reason) for r in q] == [(2, fact_load.UNKNOWN_CENTER)]


def test_fact_load_fails_on_schema_drift(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "x")], "invoice_no long, line_no string").write.parquet(f"{folder}/revenue_lines.parquet")
    with pytest.raises(SchemaMismatch):
        fact_load.load_fact(spark, folder, f"{folder}/f", f"{folder}/q")


def _merge_input(spark, tmp_path):
    t0 = datetime(2024, 1, 2, 2, 0, tzinfo=timezone.utc)
    lines = [
        dict(invoice_no=1, line_no=1, payment_date=date(2024, 1, 1), revenue=D("10"), loaded_at=t0),
        dict(invoice_no=1, line_no=1, payment_date=date(2024, 1, 1), revenue=D("10"), loaded_at=t0),
        dict(invoice_no=1, line_no=2, payment_date=date(2024, 1, 1), revenue=D("20"), loaded_at=t0),
        # a correction of line (1, 2) loaded two months later
        dict(invoice_no=1, line_no=2, payment_date=date(2024, 1, 1), revenue=D("25"), loaded_at=t0 + timedelta(days=60)),
        dict(invoice_no=2, line_no=1, payment_date=date(2024, 2, 3), revenue=D("30"), loaded_at=t0 + timedelta(days=33)),
        # a late line: paid in January, loaded in March
        dict(invoice_no=3, line_no=1, payment_date=date(2024, 1, 20), revenue=D("40"), loaded_at=t0 + timedelta(days=62)),
        dict(invoice_no=4, line_no=1, payment_date=date(2024, 3, 30), revenue=D("50"), loaded_at=t0 + timedelta(days=95)),
    ]
    folder = write_tables(spark, str(tmp_path / "in"), lines=lines)
    return read_table(spark, folder, "revenue_lines")


def _state(df):
    return sorted((r.invoice_no, r.line_no, str(r.revenue)) for r in df.collect())


EXPECTED = [(1, 1, "10.0000"), (1, 2, "25.0000"), (2, 1, "30.0000"), (3, 1, "40.0000"), (4, 1, "50.0000")]


def test_merge_keeps_latest_and_survives_restart(spark, tmp_path):
    lines = _merge_input(spark, tmp_path)
    straight = merge.merge_in_batches(spark, lines, str(tmp_path / "a"))
    assert _state(straight.read()) == EXPECTED
    root = str(tmp_path / "b")
    merge.merge_in_batches(spark, lines, root, stop_after=2)
    assert len(merge.MergeTarget(spark, root).applied_batches()) == 2
    resumed = merge.merge_in_batches(spark, lines, root)
    assert _state(resumed.read()) == EXPECTED
    # Running again applies nothing new and changes nothing.
    assert _state(merge.merge_in_batches(spark, lines, root).read()) == EXPECTED


def test_merge_redoes_a_batch_that_stopped_before_commit(spark, tmp_path):
    lines = _merge_input(spark, tmp_path)
    root = str(tmp_path / "c")
    merge.merge_in_batches(spark, lines, root, stop_after=1)
    target = merge.MergeTarget(spark, root)
    # A batch whose data was written but whose commit never happened: an orphan folder.
    orphan = f"{root}/data/batch=2024-02/attempt=dead"
    lines.filter(F.date_format("loaded_at", "yyyy-MM") == "2024-02") \
        .withColumn("payment_month", F.lit("2024-02")).write.partitionBy("payment_month").parquet(orphan)
    assert target.applied_batches() == {"2024-01"}
    assert _state(merge.merge_in_batches(spark, lines, root).read()) == EXPECTED


def test_merge_takes_later_deliveries_of_a_load_month(spark, tmp_path):
    t0 = datetime(2024, 10, 2, 3)
    row = dict(line_no=1, payment_date=date(2024, 10, 1), revenue=D("10"))
    first = [dict(row, invoice_no=1, loaded_at=t0)]
    later = [*first, dict(row, invoice_no=2, loaded_at=t0), dict(row, invoice_no=3, loaded_at=t0 + timedelta(days=19))]
    root = str(tmp_path / "target")
    for name, lines in (("a", first), ("b", later)):
        folder = write_tables(spark, str(tmp_path / name), lines=lines)
        target = merge.merge_in_batches(spark, read_table(spark, folder, "revenue_lines"), root)
    assert [k[0] for k in _state(target.read())] == [1, 2, 3]


def test_merge_moves_a_line_to_its_corrected_month(spark, tmp_path):
    t0 = datetime(2024, 3, 2, 3)
    lines = [dict(invoice_no=1, line_no=1, payment_date=date(2024, 1, 5), revenue=D("10"), loaded_at=t0),
             dict(invoice_no=1, line_no=1, payment_date=date(2024, 2, 5), revenue=D("12"), loaded_at=t0 + timedelta(days=40))]
    folder = write_tables(spark, str(tmp_path / "in"), lines=lines)
    target = merge.merge_in_batches(spark, read_table(spark, folder, "revenue_lines"), str(tmp_path / "out"))
    assert _state(target.read()) == [(1, 1, "12.0000")]


def test_merge_leaves_months_without_earlier_versions_as_they_are(spark, tmp_path):
    t0 = datetime(2024, 3, 2, 3)
    row = dict(line_no=1, payment_date=date(2024, 2, 5), revenue=D("10"))
    lines = [dict(row, invoice_no=1, loaded_at=t0), dict(row, invoice_no=2, loaded_at=t0 + timedelta(days=40))]
    folder = write_tables(spark, str(tmp_path / "in"), lines=lines)
    target = merge.merge_in_batches(spark, read_table(spark, folder, "revenue_lines"), str(tmp_path / "out"))
    first, second = target.month_folders()["2024-02"]
    assert "batch=2024-03" in first and "batch=2024-04" in second
    assert [k[0] for k in _state(target.read())] == [1, 2]


def test_lines_are_shuffled_before_copies_are_dropped(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines, centers = (read_table(spark, folder, name) for name in ("revenue_lines", "centers"))
    for df in (fact_load.clean_lines(lines, centers.select("center_id"), 4), baskets.basket_size_quantiles(spark, folder),
               visits.visit_frequency_history(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        first = max(plan.rfind("Exchange hashpartitioning"), plan.rfind("Exchange rangepartitioning"))
        assert first > 0 and "HashAggregate" not in plan[first:]


def test_first_comparable_week(spark, data_root, tmp_path):
    from weekledger.sources.tables import Tables
    assert backfill.first_comparable_week_end(Tables(spark, os.path.join(data_root, "sf0.001"))) == date(2022, 9, 4)
    folder = write_tables(spark, str(tmp_path), lines=[dict(payment_date=date(2021, 12, 1))])
    assert backfill.first_comparable_week_end(Tables(spark, folder)) == date(2023, 9, 3)


def test_backfill_equals_weekly_report_and_resumes(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    p = ReportParams.for_week_ending(date(2024, 10, 20))
    out = str(tmp_path / "bf")
    backfill.backfill(spark, folder, out, p, first_week_end=date(2023, 7, 2), weeks_per_batch=5, stop_after=2)
    assert len(backfill.written_weeks(spark, out)) == 10
    backfill.backfill(spark, folder, out, p, first_week_end=date(2023, 7, 2), weeks_per_batch=5)
    got = {(r.week_end, r.act_bud): (r.wtd, r.mtd, r.ytd) for r in spark.read.parquet(out).collect()}
    assert len(got) == 3 * 69
    # Week-end samples around a year end (2024-08-25) and a new year (2024-09-01).
    for we in [date(2023, 7, 2), date(2024, 8, 25), date(2024, 9, 1), date(2024, 10, 20)]:
        weekly = {r.act_bud: r for r in business.total_business(spark, folder, ReportParams.for_week_ending(we)).collect()}
        for label in ("Actual", "Budget", "Last Year"):
            r = weekly[label]
            assert got[(we, label)] == (int(r.wtd), int(r.mtd), int(r.ytd)), (we, label)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(spark, lines, landing, months):
    for m in months:
        lines.filter(F.date_format("loaded_at", "yyyy-MM") == m).coalesce(1).write.mode("append").parquet(landing)


def test_daily_sales_stream_restart_equals_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, folder, "revenue_lines").filter(F.col("loaded_at") < F.lit("2022-04-01"))
    months = [r.m for r in lines.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, lines, landing, months[:3])
    run_daily_sales_stream(spark, landing, work)           # stops when the landed files are done
    _land(spark, lines, landing, months[3:])
    result = read_daily_sales(spark, run_daily_sales_stream(spark, landing, work))  # resumes from checkpoint
    expected = daily_center_sales(lines.dropDuplicates(["invoice_no", "line_no"]))
    assert _rows(result) == _rows(expected.select(*result.columns))


def test_week_to_date_stream_equals_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, folder, "revenue_lines").filter(F.col("payment_date") >= F.lit("2024-10-01"))
    months = [r.m for r in lines.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, lines, landing, months)
    got = {r.region: (r.revenue, r.transactions) for r in
           read_week_to_date(spark, run_week_to_date_stream(spark, landing, folder, work)).collect()}
    p = ReportParams.for_run_date()
    week = (lines.filter(F.col("payment_date").between(p.week_start, p.week_end) & ~F.col("is_loyalty_payment"))
            .dropDuplicates(["invoice_no", "line_no"]))
    centers = center_scope(read_table(spark, folder, "centers"), p).select("center_id", "region")
    expected = {r.region: (r.revenue, r.transactions) for r in region_week_figures(week, centers).collect()}
    assert got == expected and got
    assert round(sum(v[0] for v in got.values())) == business.total_business(spark, folder).filter(
        "act_bud = 'Actual'").first().wtd


def test_daily_sales_stream_counts_files_arriving_out_of_order(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, folder, "revenue_lines").filter(F.col("loaded_at") < F.lit("2022-03-01"))
    months = [r.m for r in lines.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, lines, landing, months[2:])
    run_daily_sales_stream(spark, landing, work)
    _land(spark, lines, landing, months[:2])   # an old load delivered after newer ones
    result = read_daily_sales(spark, run_daily_sales_stream(spark, landing, work))
    expected = daily_center_sales(lines.dropDuplicates(["invoice_no", "line_no"]))
    assert _rows(result) == _rows(expected.select(*result.columns))


def test_a_batch_of_the_stream_is_read_once(spark, tmp_path):
    row, reads = dict(payment_date=date(2024, 10, 15), revenue=D("10")), spark.sparkContext.accumulator(0)
    folder = write_tables(spark, str(tmp_path / "in"), lines=[
        dict(row, invoice_no=1), dict(row, invoice_no=1), dict(row, invoice_no=2), dict(row, invoice_no=3, payment_date=date(2024, 10, 1))])

    @F.udf("date")
    def counted(payment_date):
        reads.add(1)
        return payment_date
    batch = read_table(spark, folder, "revenue_lines").withColumn("payment_date", counted("payment_date"))
    result = str(tmp_path / "result")
    handle = upsert_by_week(str(tmp_path / "lines"), result, COLUMNS, INVOICE, daily_center_sales)
    handle(batch, 0)
    assert reads.value == 4
    handle(batch.limit(0), 1)   # nothing new
    expected = [(date(2024, 10, 1), 1, D("10"), 1, 1), (date(2024, 10, 15), 1, D("20"), 2, 2)]
    assert _rows(read_daily_sales(spark, result)) == expected
