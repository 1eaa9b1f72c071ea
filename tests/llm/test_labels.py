import pytest

from reelcast.llm.labels import hash_bound, in_sample


def test_sample_size(spark):
    ids = spark.range(100_000)
    for rows in (100_000, 10_000_000):
        found = ids.filter(in_sample("id", 20_000, rows)).count()
        assert found == pytest.approx(20_000 * 100_000 / rows, rel=0.2)
    assert ids.filter(in_sample("id", 200_000, 100_000)).count() == 100_000


def test_largest_tables_keep_a_sample():
    share = (hash_bound(10_000, 10**12) + (1 << 63)) / 2**64
    assert share * 10**12 == pytest.approx(10_000)
