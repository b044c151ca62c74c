"""Physical-plan checks: graph queries stay JVM-side, scans prune columns and push filters."""

import pytest

from castgraph.plans import landing, serving


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [serving.recommend_alternatives, serving.recommend_alternatives_by_id,
                                serving.ego_network, serving.costar_counts, serving.jaccard_alternatives])
def test_graph_queries_use_no_python_and_no_cartesian_product(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_payload_scan_pushes_kind_and_status_filters(spark, sf0001):
    plan = _plan(landing.pending_credits(spark, sf0001))
    assert "EqualTo(kind,credits)" in plan and "EqualTo(status,200)" in plan


def test_graph_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(serving.recommend_alternatives_by_id(spark, sf0001))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas, plan
    assert all("character" not in s and "embedding" not in s for s in schemas)


def test_log_is_scanned_once_and_each_kind_parsed_once(spark, sf0001):
    from castgraph.plans import inputs
    from castgraph.sources import responses as log

    plan = _plan(log.parse_all(inputs.responses(spark, sf0001)))
    assert plan.count("FileScan") == 1
    assert plan.count("from_json(") == 2


def test_payload_choice_parses_each_body_once(spark, sf0001):
    from castgraph.plans import inputs
    from castgraph.sources import responses as log

    assert _plan(log.credit_payloads(inputs.responses(spark, sf0001))).count("from_json(") == 1
