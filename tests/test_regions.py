from areacast.runtime import run_concurrently
from tests import made_up


def test_year_cutoff_is_consistent_across_concurrent_jobs(spark):
    region_specs = (([area], [2019, 2021, 2020, 2022] * 50) for area in range(2000))
    configs = made_up.regions(spark, *region_specs).through(2020).configs
    is_invalid = "size(years) != 100 OR array_max(years) > 2020"
    invalid_counts = run_concurrently(
        spark, lambda _: configs.where(is_invalid).count(), range(16)
    )
    assert set(invalid_counts.values()) == {0}
