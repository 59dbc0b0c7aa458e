"""Warehouse builds, incremental maintenance and range reads over written tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.plans import dashboard, rfm, warehouse
from marketlens.plans.star import dim_product
from marketlens.session import written
from marketlens.sources.ingest import range_predicates
from marketlens.sources.tables import read_raw, refresh_fact_partitions, table_path, write_fact, write_table


def same(a, b):
    a = a.select(*b.columns)
    return not a.exceptAll(b).count() and not b.exceptAll(a).count()


def test_catalog_follows_the_source(spark, data_dir, scratch):
    counts = []
    for scale in ("sf0.001", "odd"):
        root = f"{scratch}/{scale}"
        got = {r.table_name: r.row_count for r in warehouse.warehouse_register(spark, str(data_dir / scale), root).collect()}
        assert got["fact_sales"] == spark.read.parquet(f"{root}/warehouse/fact_sales.parquet").count()
        counts.append(got)
    assert counts[0] != counts[1]


def test_every_row_falls_in_one_range(spark, data_dir):
    orders = read_raw(spark, str(data_dir / "odd"), "raw_orders")
    bounds = [dt.datetime(2017, 3, 1), dt.datetime(2018, 1, 1, 12, 30)]
    ranges = range_predicates("order_purchase_timestamp", bounds)
    hits = sum((F.coalesce(F.expr(r), F.lit(False)).cast("int") for r in ranges), F.lit(0))
    assert [r[0] for r in orders.select(hits).distinct().collect()] == [1]


def test_dashboard_tables_equal_the_measures_from_raw_tables(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    rows = {r.table_name: r.row_count for r in warehouse.dashboard_refresh(spark, folder, scratch).collect()}
    for name, job in {
        "total_revenue": dashboard.total_revenue_job,
        "buyer_count": dashboard.buyer_count_job,
        "customers_by_state": dashboard.customers_by_state_job,
        "segment_share": dashboard.segment_share_job,
        "monthly_revenue_by_state": dashboard.monthly_revenue_by_state_job,
        "segment_revenue": dashboard.segment_revenue_job,
        "quarterly_revenue": dashboard.quarterly_revenue_job,
    }.items():
        table = spark.read.parquet(table_path(f"{scratch}/dashboard", name))
        assert rows[name] == table.count() and rounded(table) == rounded(job(spark, folder))


def test_a_stopped_build_can_be_started_again(spark, data_dir, scratch, monkeypatch):
    folder = str(data_dir / "odd")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "write_fact", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.star_schema_build(spark, folder, f"{scratch}/stopped", "stopped_dw")
    counts = warehouse.star_schema_build(spark, folder, f"{scratch}/stopped", "stopped_dw").collect()
    assert sorted(counts) == sorted(warehouse.star_schema_build(spark, folder, f"{scratch}/whole", "whole_dw").collect())
    for name in warehouse.WAREHOUSE_TABLES:
        again, whole = (spark.read.parquet(table_path(f"{scratch}/{run}/warehouse", name)) for run in ("stopped", "whole"))
        assert same(again, whole)


def rounded(df):
    """Rows as text in a fixed order, floating-point columns to six digits."""
    return sorted(str([f"{v:.6g}" if isinstance(v, float) else v for v in row]) for row in df.collect())


def test_approximate_buyers_are_close_to_exact_ones(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact = {r[0]: r[1] for r in dashboard.customers_by_state_job(spark, folder).select("customer_state", "buyers").collect()}
    got = {r[0]: r[1] for r in dashboard.approx_buyers_by_state_job(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - n) <= max(2, 0.05 * n) for s, n in exact.items())


def test_approximate_quintile_bounds_split_people_evenly(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    people = rfm.rfm_metrics_job(spark, folder).select("recency", "frequency", "monetary").toPandas().astype(float)
    got = dashboard.approx_rfm_quintile_bounds_job(spark, folder).collect()
    assert len(got) == 12
    for r in got:
        values = people[r.metric].dropna()
        assert (values == r.value).any()
        assert (values < r.value).mean() <= r.quantile + 0.01 and (values <= r.value).mean() >= r.quantile - 0.01


def test_ids_take_little_room_in_written_tables(spark, scratch):
    rows = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("order_id"), F.lit(2017).alias("order_year"), F.lit(1).alias("order_month"))
    files = [*written(rows, "ids").inputFiles()]
    for name, write in {"table": write_table, "fact": write_fact, "refreshed": refresh_fact_partitions}.items():
        files += spark.read.parquet(write(rows, f"{scratch}/{name}")).inputFiles()
    found = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in files]
    assert sum(m.num_rows for m in found) == 4 * 2000
    sizes = [m.row_group(g).column(0).total_compressed_size / m.row_group(g).num_rows for m in found for g in range(m.num_row_groups)]
    assert max(sizes) < 28  # of 36 bytes
