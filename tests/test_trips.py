from fleetlens.duckdb_sql import query_sql
from fleetlens.operators.trips import trip_candidates
from tests.compare import assert_same_rows


def test_trip_candidates_matches_sql(spark, mid_dir):
    assert_same_rows(trip_candidates(spark, mid_dir), mid_dir, query_sql("trip_candidates"))


def test_trip_candidates_odd_rows(spark, odd_dir):
    assert_same_rows(trip_candidates(spark, odd_dir), odd_dir, query_sql("trip_candidates"))
