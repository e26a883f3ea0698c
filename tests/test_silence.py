"""Silent sensors on a stream equal the rule stated in SQL, however the input is cut."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_matches
from tests.stream_input import split_table
from tidemark.sources import schemas
from tidemark.streaming import silence

FOLDER = os.path.join(data_root(), "sf0.001")
READINGS = os.path.join(FOLDER, "sensor_readings.parquet")


@pytest.mark.parametrize("parts", [1, 7])
def test_silences_over_batches_and_restart(spark, scratch, parts):
    inp = f"{scratch}/in"
    for files in ({"first": (parts + 1) // 2}, {"start": (parts + 1) // 2}):
        split_table(READINGS, inp, parts, **files)
        found = silence.run_sensor_silence(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    assert_matches(found, FOLDER, silence.SENSOR_SILENCE_SQL)


def test_a_silence_is_told_before_it_ends(spark, scratch):
    """Made-up readings: sensor a stops at 0 ms and sends an old reading, b goes on, then a returns; null is a sensor too."""
    batches = [[(1, "a", 0), (2, None, 5), (3, "b", 3_601_000)], [(4, "a", -5), (5, "b", 3_601_001)], [(6, "a", 3_700_000)]]
    told = []
    for rows in batches:
        readings = spark.createDataFrame([(s, i, 20, t) for s, i, t in rows], schemas.SENSOR_READINGS)
        readings.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = silence.run_sensor_silence(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
        told.append(sorted(map(tuple, found.collect()), key=repr))
    assert told == [[("a", 1, 0, None)], [("a", 1, 0, None)], [("a", 1, 0, 6), (None, 2, 5, None)]]
