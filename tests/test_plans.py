"""Physical-plan checks: shuffles, pushed filters and where Python runs."""

import pytest

from ridewatch.plans import  reports, rides, wire


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_flagship_has_one_shuffle(spark, sf_small):
    plan = _plan(rides.long_ride_alerts(spark, sf_small))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<ride_id:bigint,is_start:boolean,event_time:timestamp>" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("query", [rides.ride_pairs, rides.alerts_per_driver, rides.driver_event_counts,
                                   
                                    reports.driver_daily_summary,
                                   wire.ingest_ride_json, wire.message_delay_stats])
def test_batch_queries_stay_in_the_jvm(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan
