import pytest

from jobloom import settings
from tests.support import configured

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_defaults_derive_from_advisory_partition_size(spark):
    assert (settings.small_input_bytes(spark), settings.slice_rows(spark)) == (
        8 * 2**20,
        104857,
    )
    with configured(spark, {ADVISORY_PARTITION_SIZE_KEY: "640KB"}):
        assert (settings.small_input_bytes(spark), settings.slice_rows(spark)) == (
            80 * 2**10,
            1024,
        )


def test_library_settings_override_advisory_partition_size(spark):
    with configured(
        spark,
        {
            ADVISORY_PARTITION_SIZE_KEY: "1g",
            settings.SMALL_INPUT_BYTES: "2k",
            settings.SLICE_ROWS: "50",
        },
    ):
        assert (settings.small_input_bytes(spark), settings.slice_rows(spark)) == (
            2048,
            50,
        )


def test_rejects_invalid_byte_size(spark):
    with configured(spark, {settings.BROADCAST_BYTES: "plenty"}), pytest.raises(
        ValueError, match="not a size"
    ):
        settings.broadcast_bytes(spark)
