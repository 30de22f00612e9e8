from contextlib import ExitStack

from areacast.runtime import unless_set

CONFIG_KEY = "spark.areacast.example"


def test_config_stays_set_until_last_overlapping_job_ends(spark):
    with ExitStack() as stack:
        with unless_set(spark, {CONFIG_KEY: "on"}):
            stack.enter_context(unless_set(spark, {CONFIG_KEY: "on"}))
        assert spark.conf.get(CONFIG_KEY, None) == "on"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_user_config_is_not_overridden(spark, setting):
    setting(CONFIG_KEY, "off")
    with unless_set(spark, {CONFIG_KEY: "on"}):
        assert spark.conf.get(CONFIG_KEY) == "off"
    assert spark.conf.get(CONFIG_KEY) == "off"
