import pytest

from varve.session import cached, map_concurrently, scoped_settings


def test_scoped_settings_are_restored_on_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_values = [spark.conf.get(key) for key in settings]
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key) for key in settings] == original_values


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(KeyError), cached(spark.range(7)) as df:
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
