"""Chunk lengths change how work is spread, never what comes out."""

import pytest

from fleetlens.operators import trips
from tests.compare import normalized


@pytest.mark.parametrize("query", [trips.trip_candidates, trips.trip_flows])
def test_shorter_chunks_give_the_same_rows(spark, odd_dir, query):
    usual, short = (normalized([tuple(r) for r in df.collect()]) for df in (query(spark, odd_dir), query(spark, odd_dir, chunk_seconds=120)))
    assert usual == short and usual
