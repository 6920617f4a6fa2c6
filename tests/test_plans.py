"""Physical plan checks: pruned scans, broadcast lookups, no Python evaluation,
and results that do not depend on how the input is partitioned."""

import contextlib
import io
import re

from adlens.operators.kpi import kpi_report
from adlens.plans import geo, reports, tags
from tests.oracle import assert_same_rows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def count_nodes(plan: str, name: str) -> int:
    """Operators named ``name`` in the numbered details of a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_region_report_reads_only_needed_columns(spark, sf_small):
    plan = plan_text(kpi_report(spark.read.parquet(f"{sf_small}/ad_events.parquet"),
                                ["provincename", "cityname"]))
    [schema] = read_schemas(plan)
    assert len(schema.split(",")) == 11
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert count_nodes(plan, "Exchange") == 1
    assert count_nodes(plan, "HashAggregate") == 2


def test_all_dimensions_is_one_scan_and_one_shuffle_of_the_log(spark, sf_small):
    plan = plan_text(reports.kpi_all_dimensions(spark, sf_small))
    assert count_nodes(plan, "Expand") == 1
    log_scans = [s for s in read_schemas(plan) if "requestmode" in s]
    assert len(log_scans) == 1


def test_lookups_are_broadcast_and_python_free(spark, sf_small):
    plan = plan_text(tags.event_tags(spark, sf_small))
    assert count_nodes(plan, "BroadcastHashJoin") >= 3
    assert count_nodes(plan, "SortMergeJoin") == 0
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for schema in read_schemas(plan):
        assert "title" not in schema and "uuid" not in schema


def test_lookups_too_large_to_broadcast_shuffle_few_columns(spark, sf_small):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_text(tags.event_tags(session, sf_small))
    shuffled = re.findall(r"^\(\d+\) Exchange *\nInput \[\d+\]: (.*)$", plan, re.M)
    assert any("appid" in columns for columns in shuffled)
    for columns in shuffled:
        assert "keywords" not in columns and "cityname" not in columns


def test_geohash_key_is_not_pushed_into_scans(spark, sf_small):
    plan = plan_text(geo.lookup_business_area(spark, sf_small))
    scans = plan.split("Scan parquet ")[1:]
    log_scans = [s for s in scans if "ad_events" in s.split("\n\n")[0]]
    assert log_scans
    for scan in log_scans:
        details = scan.split("\n\n")[0]
        assert "PushedFilters: []" in details or "PushedFilters" not in details
        assert "DataFilters" not in details or "DataFilters: []" in details


def test_results_do_not_depend_on_partitioning(spark, sf_small, tmp_out):
    events = spark.read.parquet(f"{sf_small}/ad_events.parquet")
    base = kpi_report(events, ["provincename", "cityname"])
    shuffled = kpi_report(events.repartition(7, "sessionid"), ["provincename", "cityname"])
    assert_same_rows(shuffled, base.toPandas())
    edges = spark.read.parquet(f"{sf_small}/ad_events.parquet")
    from adlens.operators.identity import device_components
    one = device_components(edges)
    other = device_components(edges.repartition(5))
    assert_same_rows(other, one.toPandas())
