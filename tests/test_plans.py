"""Physical plans: pruned scans, pushed filters, one customer shuffle, no Python in the row path."""

import re

from riskloom.plans import encoding, features, profile, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_customer_rfm_is_one_pruned_shuffle(spark, sf_mid):
    plan = _plan(features.customer_rfm(spark, sf_mid))
    assert len(re.findall(r"Exchange hashpartitioning\(CustomerId", plan)) == 1
    assert "isnotnull(CustomerId" in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert all("BatchId" not in s and "ProductId" not in s for s in scans)
    assert not any(n in plan for n in PYTHON_NODES)


def test_request_validation_is_row_local(spark, sf_mid):
    plan = _plan(scoring.request_validation(spark, sf_mid))
    assert "Exchange" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_latest_request_shuffles_once_by_request(spark, sf_mid):
    plan = _plan(scoring.latest_request_scores(spark, sf_mid))
    assert len(re.findall(r"Exchange hashpartitioning\(request_id", plan)) == 1
    assert not any(n in plan for n in PYTHON_NODES)


def test_no_unpartitioned_window_over_customers(spark, sf_mid):
    for df in (features.customer_rfm(spark, sf_mid), features.category_diversity(spark, sf_mid),
               scoring.customer_credit_scores(spark, sf_mid), encoding.woe_fit(spark, sf_mid)):
        plan = _plan(df)
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert m.group(1).strip(), "window without partition keys"


def test_woe_lookups_are_broadcast(spark, sf_mid):
    plan = _plan(encoding.woe_transform(spark, sf_mid))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_histogram_shuffles_bins_only(spark, sf_mid):
    plan = _plan(profile.amount_histogram(spark, sf_mid))
    assert "SortMergeJoin" not in plan
    assert not any(n in plan for n in PYTHON_NODES)
