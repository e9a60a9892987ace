"""Physical-plan properties the jobs rely on at scale."""

from tessera.plans import addresses as AD
from tessera.plans import auctions as A
from tessera.plans import incidents as I
from tessera.plans import ratings as R
from tessera.plans import routes as G


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_filter_reaches_the_scan_and_only_price_is_read(spark, sf01):
    plan = plan_of(A.bid_rows_price_above(spark, sf01))
    assert "GreaterThan(price,200.0)" in plan
    assert "ReadSchema: struct<price:double>" in plan


def test_top_k_keeps_only_k_rows_per_task(spark, sf01):
    plan = plan_of(I.top_districts(spark, sf01))
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_match_count_is_a_scalar_subquery_not_a_window(spark, sf01):
    plan = plan_of(I.incidents_year_category(spark, sf01))
    assert "Subquery" in plan and "Window" not in plan
    assert "EqualTo(category,VANDALISM)" in plan


def test_join_report_joins_counts_not_rows(spark, sf01):
    plan = plan_of(AD.address_join_report(spark, sf01))
    assert plan.count("Join") == 1 and "FullOuter" in plan
    # The plan prints parents before children: aggregates below the join.
    assert plan.rindex("HashAggregate") > plan.index("FullOuter")


def test_movie_summary_aggregates_before_joining_titles(spark, sf01):
    plan = plan_of(R.movie_rating_summary(spark, sf01))
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]


def test_graph_jobs_read_the_materialised_routes_not_the_flights(spark, sf01):
    for job in (G.route_triplets, G.airport_degrees, G.highest_fare_routes):
        plan = plan_of(job(spark, sf01))
        assert "flights.parquet" not in plan, job.__name__


def test_no_python_in_the_report_plans(spark, sf01):
    for job in (I.incidents_per_year, R.demographic_rating_summary, A.auction_summary_report):
        assert "EvalPython" not in plan_of(job(spark, sf01))


def test_address_join_salts_its_hot_addresses(spark, sf01):
    plan = plan_of(AD.address_inner_join(spark, sf01))
    assert "Generate explode" in plan and "Union" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
