"""Physical plan checks: partition pruning, no Python evaluation, no unpartitioned windows over facts."""

from __future__ import annotations

import datetime as dt

from courierbook.operators import settlement
from courierbook.plans import feed_reports, ledger_reports
from courierbook.plans import warehouse_jobs as J
from courierbook.sources.pages import all_feed_pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_and_parsing_run_without_python(spark, sf01):
    for df in (ledger_reports.courier_ledger(spark, sf01), feed_reports.parse_feed_records(spark, sf01),
               ledger_reports.courier_ledger_per_order(spark, sf01)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_ledger_aggregates_partially_and_prunes_columns(spark, sf01):
    plan = _plan(ledger_reports.courier_ledger(spark, sf01))
    assert "partial_sum" in plan and "partial_count" in plan
    assert "ReadSchema: struct<order_id:bigint,courier_id:bigint,rate:int,tip_sum:decimal(18,2)>" in plan
    assert "Window" not in plan


def test_month_reads_prune_order_month_partitions(spark, sf01):
    store = J._fresh_store(spark, sf01, "plan-test")
    day = dt.date(2023, 7, 14)
    J.run_daily_load(store, all_feed_pages(spark, sf01), day)
    wh = store.core_for_order_months([(2023, 7)])
    plan = _plan(settlement.courier_ledger(wh, order_months=[(2023, 7)]))
    assert "PartitionFilters: [isnotnull(order_month" in plan and "2023-07-01" in plan
    assert "calendar" not in plan


def test_table_check_steps_find_planted_defects(spark, sf001, tmp_path):
    import os
    from decimal import Decimal

    from courierbook.plans import building_blocks as B

    root = str(tmp_path)
    for name in ["courier_dim", "calendar_dim", "delivery_facts"]:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    orders = spark.read.parquet(os.path.join(sf001, "order_facts.parquet"))
    first = orders.orderBy("id").first()
    # Made-up defective order rows: a repeated key, a negative amount, a missing calendar row.
    bad = spark.createDataFrame([(first.id, "o-dup", first.calendar_id, Decimal(1)),
                                 (10**9, "o-neg", first.calendar_id, Decimal(-1)),
                                 (10**9 + 1, "o-orphan", -7, Decimal(1))], orders.schema)
    orders.unionByName(bad).write.parquet(os.path.join(root, "order_facts.parquet"))
    unique = {(r.table_name, r.rule, r.row_id) for r in B.check_unique(spark, root).collect()}
    assert unique == {("orders", "unique:id", first.id)}
    ranges = {(r.rule, r.row_id) for r in B.check_ranges(spark, root).collect()}
    assert ranges == {("range:sum", 10**9)}
    refs = {(r.table_name, r.rule, r.row_id) for r in B.check_references(spark, root).collect()}
    assert refs == {("orders", "reference:calendar_id", 10**9 + 1)}
    assert B.check_not_null(spark, root).count() == 0
