"""Physical plans: no nested-loop or cartesian joins, no Python per row, pushdown."""

from __future__ import annotations

from flowtally.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriched_report_plan(spark, sample_folder):
    plan = plan_text(q.enriched_flows(spark, sample_folder))
    for forbidden in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan


def test_range_join_plan_is_equi_join(spark, sample_folder):
    plan = plan_text(q.ip_range_join_report(spark, sample_folder))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_line_scan_reads_only_needed_columns(spark, sample_folder):
    plan = plan_text(q.flow_csv_scan(spark, sample_folder))
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in plan
    assert "ReadSchema: struct<file_id:bigint,path:string,file_name:string,header:string" in plan
