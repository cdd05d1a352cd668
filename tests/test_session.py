from stonetrade.session import create_isolated_session


def test_isolated_session_skips_static_configs_set_after_startup(spark):
    parent_session = spark.newSession()
    # Mimic how SparkSession.builder applies its configs to an already running session.
    parent_session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "3g"
    )
    parent_session.conf.set("spark.sql.shuffle.partitions", "5")
    assert (
        create_isolated_session(parent_session).conf.get("spark.sql.shuffle.partitions")
        == "5"
    )
