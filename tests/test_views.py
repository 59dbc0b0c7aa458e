"""The named views can be queried and joined in SQL text, also after they are made again."""

from marketlens.plans.views import customer_sql_views_job


def test_views_hold_their_results(spark, data_dir):
    customer_sql_views_job(spark, str(data_dir / "sf0.001"))
    counts = {r.view_name: r.row_count for r in customer_sql_views_job(spark, str(data_dir / "odd")).collect()}
    assert len(counts) == 12
    for name, rows in counts.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == rows
    assert counts["order_payments"] > counts["order_payments_cleaned"]
    assert counts["rfm"] == counts["final_rfm"] == counts["customer_segments"]
    joined = "SELECT count(*) FROM customer_segments s JOIN customer_details d USING (customer_unique_id) WHERE s.monetary > 0"
    assert 0 < spark.sql(joined).first()[0] <= counts["rfm"]
