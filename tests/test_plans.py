"""Physical plan shapes: pruned, pushed-down scans, no shuffle where none is needed, no Python."""

import contextlib
import io
import os

import pytest

from taxilake.plans import reports


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["conform_green", "conform_yellow", "all_trips", "conform_zones", "conform_yellow_legacy"])
def test_silver_plans_have_no_shuffle_and_no_python(spark, tables, name):
    plan = formatted_plan(getattr(reports, name)(spark, tables))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "codegen id" in plan


@pytest.mark.parametrize("name", ["conform_green", "conform_yellow", "all_trips"])
def test_silver_rule_null_checks_reach_the_scan(spark, tables, name):
    plan = formatted_plan(getattr(reports, name)(spark, tables))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("IsNotNull(trip_distance)" in line for line in pushed)
    # The distance comparison is evaluated on rows, never used to skip row groups by their
    # statistics (which leave NaN out).
    assert not any("GreaterThanOrEqual" in line for line in pushed)
    assert "isnan(trip_distance" in plan


def test_scan_reads_only_mapped_columns(spark, tables):
    plan = formatted_plan(reports.conform_green(spark, tables))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("store_and_fwd_flag", "RatecodeID", "extra", "mta_tax", "ehail_fee", "trip_type"):
        assert unused not in read_schema


@pytest.mark.parametrize("name", ["trips_enriched", "pickup_zone_trips", "borough_pair_flows", "airport_trip_summary", "unknown_zone_trips"])
def test_zone_dimension_is_broadcast(spark, tables, name):
    plan = formatted_plan(getattr(reports, name)(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["daily_trip_summary", "daily_zone_revenue", "duplicate_trips", "approx_fare_quantiles_by_zone"])
def test_aggregates_combine_before_the_shuffle(spark, tables, name):
    plan = formatted_plan(getattr(reports, name)(spark, tables))
    assert "partial_" in plan


def test_trips_are_aggregated_before_joining_zone_names(spark, tables):
    plan = formatted_plan(reports.borough_trip_summary(spark, tables))
    join_at = plan.index("BroadcastHashJoin")
    first_agg = plan.index("HashAggregate")
    # In the tree printout the final aggregate comes first, then the join, then the
    # per-zone aggregate below it.
    assert plan.count("HashAggregate") >= 4
    assert first_agg < join_at
