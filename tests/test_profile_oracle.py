"""Profiling jobs against their reference SQL, and bounds for the approximate ones."""

import pytest

from riskloom.plans import profile as jobs
from tests.oracle import duck

CASES = {
    "transaction_time_parts": None,
    "debit_credit_counts": None,
    "table_overview": ["column"],
    "null_counts": ["column"],
    "column_kinds": ["column"],
    "numeric_describe": ["column"],
    "channel_value_counts": ["ChannelId"],
    "category_value_counts": ["ProductCategory"],
    "pricing_strategy_counts": ["PricingStrategy"],
    "top_products": ["rank"],
    "transaction_preview": ["row_no"],
    "top_category": None,
    "peak_hour": None,
    "amount_histogram": ["bin"],
    "customer_spend_histogram": ["bin"],
    "tx_count_log_histogram": ["bin"],
    "debit_log_histogram": ["bin"],
    "credit_log_histogram": ["bin"],
    "amount_density": ["point"],
    "amount_box_stats": None,
    "numeric_correlation": ["a", "b"],
    "volume_by_hour": ["hour"],
    "volume_by_weekday": ["pos"],
    "daily_volume": ["day"],
    "negative_share": None,
    "key_insights": None,
}


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    got = jobs.approx_amount_quantiles(spark, sf_mid).orderBy("q").collect()
    con = duck(sf_mid)
    xs = [r[0] for r in con.execute(
        "SELECT Amount FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)").fetchall()]
    n = len(xs)
    assert [r.q for r in got] == pytest.approx([i / 10 for i in range(1, 10)])
    values = [r.value for r in got]
    assert values == sorted(values)
    for r in got:
        below = sum(1 for x in xs if x < r.value)
        at_or_below = sum(1 for x in xs if x <= r.value)
        assert below <= r.q * n + 0.01 * n
        assert at_or_below >= r.q * n - 0.01 * n


def test_approx_distinct_customers_within_five_percent(spark, sf_mid):
    est = jobs.approx_distinct_customers(spark, sf_mid).first().n_customers
    exact = duck(sf_mid).execute("SELECT count(DISTINCT CustomerId) FROM transactions").fetchone()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_products_within_bounds(spark, sf_mid):
    got = jobs.approx_top_products(spark, sf_mid).collect()
    con = duck(sf_mid)
    total = con.execute("SELECT count(*) FROM transactions").fetchone()[0]
    true = dict(con.execute("SELECT ProductId, count(*) FROM transactions WHERE ProductId IS NOT NULL "
                            "GROUP BY 1").fetchall())
    assert len(got) <= 10 and len({r.ProductId for r in got}) == len(got)
    for r in got:
        assert abs(r.n - true[r.ProductId]) <= 0.001 * total
    tenth = sorted(true.values(), reverse=True)[min(9, len(true) - 1)]
    names = {r.ProductId for r in got}
    for p, c in true.items():
        if c > tenth + 0.002 * total:
            assert p in names


def test_profile_report_holds_the_values_of_the_single_jobs(spark, sf_small):
    report = jobs.transaction_profile_report(spark, sf_small).collect()
    found = {(r.section, r.item, r.metric): r.value for r in report}
    assert len(found) == len(report)

    def check(section, rows, item, metrics):
        rows = rows.collect()
        assert rows and {k[1] for k in found if k[0] == section} == {str(r[item]) for r in rows}
        for r in rows:
            for m in metrics:
                want = None if r[m] is None else pytest.approx(float(r[m]), rel=1e-9)
                assert found[section, str(r[item]), m] == want, (section, r[item], m)

    check("overview", jobs.table_overview(spark, sf_small), "column", ["non_null", "rows"])
    check("missing", jobs.null_counts(spark, sf_small), "column", ["nulls"])
    check("numeric", jobs.numeric_describe(spark, sf_small), "column", ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    check("channel", jobs.channel_value_counts(spark, sf_small), "ChannelId", ["n", "rank"])
    check("category", jobs.category_value_counts(spark, sf_small), "ProductCategory", ["n", "rank"])
    check("top_products", jobs.top_products(spark, sf_small), "ProductId", ["n", "rank"])
    check("hourly", jobs.volume_by_hour(spark, sf_small), "hour", ["n"])
    check("weekday", jobs.volume_by_weekday(spark, sf_small), "day", ["n"])
    check("daily", jobs.daily_volume(spark, sf_small).where("n > 0"), "day", ["n"])
    check("amount_histogram", jobs.amount_histogram(spark, sf_small), "bin", ["lo", "hi", "n"])
    check("credit_log_histogram", jobs.credit_log_histogram(spark, sf_small), "bin", ["lo", "hi", "n"])
    check("amount_density", jobs.amount_density(spark, sf_small), "point", ["x", "density"])
    check("customers", jobs.customer_stats_summary(spark, sf_small), "measure", ["count", "mean", "std", "q50", "max"])
    insights = jobs.key_insights(spark, sf_small).first()
    for m in ("n_customers", "mean_tx_per_customer", "negative_pct"):
        assert found["insights", "all", m] == pytest.approx(insights[m])
    assert ("insights", insights.top_category, "top_category") in found and ("insights", str(insights.peak_hour), "peak_hour") in found


def test_profile_report_scans_the_feed_a_few_times(spark, sf_small):
    plan = jobs.transaction_profile_report(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 10
