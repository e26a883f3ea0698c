import glob
import os

from tidemark.session import work_root
from tidemark.sources import schemas
from tidemark.streaming.alerts import user_keyed_process


def test_small_files_share_a_batch_of_the_keyed_process(spark, scratch):
    readings = spark.createDataFrame([(i, "a", i, 1000 * i + 1000) for i in range(30)], schemas.SENSOR_READINGS)
    readings.repartition(3).write.parquet(f"{scratch}/sensor_readings.parquet")
    known = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/user-keyed-process-*"))
    assert [r["armed_seq"] for r in user_keyed_process(spark, scratch).collect()] == [1]
    run, = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/user-keyed-process-*")) - known
    assert os.listdir(f"{run}/checkpoint/sources/0").count("0") == 1 and not os.path.exists(f"{run}/checkpoint/sources/0/1")
