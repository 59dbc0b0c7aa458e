"""What a slice of the dashboard carries through its joins."""

from marketlens.plans import dashboard, star
from marketlens.session import written


def test_a_slice_looks_up_versions_for_its_own_lines_only(spark, data_dir, monkeypatch):
    kept = {}

    def noted(df, name):
        kept[name] = written(df, name)
        return kept[name]

    monkeypatch.setattr(star, "written", noted)
    got = dashboard.sliced_dashboard_job(spark, str(data_dir / "sf0.001"), years=[2018], months=[1, 2, 3], segments=[]).first()
    lines = kept["sales_lines"]
    months = lines.selectExpr("year(purchase_date)", "month(purchase_date)").distinct().collect()
    assert {*map(tuple, months)} == {(2018, 1), (2018, 2), (2018, 3)}
    assert not {"order_purchase_timestamp", "customer_id", "seller_id"} & {*lines.columns}
    assert got.orders == lines.select("order_id").distinct().count() > 0
