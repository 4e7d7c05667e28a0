"""Approximate queries against exact counts within their stated error bounds."""

import duckdb

from fleetlens.operators.approx import daily_active_devices_approx, fleet_score_quantiles_approx


def test_daily_active_devices_within_bounds(spark, small_dir):
    got = {r["analytics_date"]: r for r in daily_active_devices_approx(spark, small_dir).collect()}
    exact = duckdb.sql(
        f"SELECT CAST(timezone('UTC', gps_time) AS DATE) d, COUNT(*) n, COUNT(DISTINCT device_id) k "
        f"FROM read_parquet('{small_dir}/gps_points.parquet') GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for d, n, k in exact:
        row = got[d]
        assert row["points"] == n
        assert 1 <= row["active_devices"] <= n
        assert abs(row["active_devices"] - k) <= max(1, 0.06 * k)


def test_score_quantiles_rank_error(spark, odd_dir):
    rows = fleet_score_quantiles_approx(spark, odd_dir).collect()
    scores = duckdb.sql(
        f"SELECT score_date, LIST(current_score) FILTER (WHERE current_score IS NOT NULL) "
        f"FROM read_parquet('{odd_dir}/driver_daily_scores.parquet') GROUP BY 1").fetchall()
    by_day = {d: sorted(v or []) for d, v in scores}
    assert len(rows) == len(by_day)
    for r in rows:
        values = by_day[r["score_date"]]
        assert r["rows"] == len(values)
        for p, name in ((0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            if not values:
                assert r[name] is None
                continue
            v = r[name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * len(values)
            # the returned value's rank range must come within 1% of n (plus one row) of the target rank
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_receipt_delay_daily(spark, odd_dir):
    from fleetlens.operators.quality import receipt_delay_daily

    rows = {r["received_date"]: r for r in receipt_delay_daily(spark, odd_dir).collect()}
    exact = duckdb.sql(
        f"SELECT CAST(timezone('UTC', received_at) AS DATE) d, COUNT(*), "
        f"COUNT(*) FILTER (WHERE epoch(received_at - gps_time) > 600), "
        f"COUNT(*) FILTER (WHERE epoch(received_at - gps_time) < 0), LIST(epoch(received_at - gps_time)) "
        f"FROM read_parquet('{odd_dir}/gps_points.parquet') GROUP BY 1").fetchall()
    assert len(rows) == len(exact)
    for d, n, late, ahead, delays in exact:
        r = rows[d]
        assert (r["rows"], r["late_rows"], r["ahead_rows"]) == (n, late, ahead)
        values = sorted(delays)
        for p, name in ((0.5, "p50_delay_seconds"), (0.95, "p95_delay_seconds")):
            lo = sum(1 for x in values if x < r[name])
            hi = sum(1 for x in values if x <= r[name])
            assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1
