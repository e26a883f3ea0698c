"""Stream jobs that close hours, continue a fold, or deliver batches whole, over several batches and a restart."""

import os

import pyarrow as pa
import pytest

from tests.conftest import data_root
from tests.oracle import assert_matches
from tests.stream_input import split_table
from tidemark.jobs import user
from tidemark.sources import schemas
from tidemark.streaming import delivery, folds, hours

FOLDER = os.path.join(data_root(), "sf0.001")


def source(name):
    return os.path.join(FOLDER, f"{name}.parquet")


def test_each_hour_is_published_once(spark, scratch):
    inp, shown = f"{scratch}/in", []
    for files in ({"first": 3}, {"start": 3}):
        split_table(source("sensor_readings"), inp, 6, **files)
        last = "start" in files
        found = hours.run_sensor_hours(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1, finish=last)
        shown.append({(r.id, r.hour_start): tuple(r) for r in found.collect()})
        assert found.count() == len(shown[-1])
    assert_matches(found, FOLDER, hours.SENSOR_HOURS_SQL)
    assert shown[0] and shown[0].items() <= shown[1].items()
    too_late = spark.read.parquet(f"{scratch}/out/too_late")
    kept = spark.read.parquet(source("sensor_readings")).dropna(subset=["temperature", "event_time"]).dropDuplicates(["seq"])
    assert too_late.count() + sum(r[2] for r in shown[1].values()) == kept.count()
    # Only hours that the watermark hasn't passed are still carried.
    now = kept.agg({"event_time": "max"}).first()[0] - 1000
    assert all(int(p[6:]) >= now // hours.HOUR_MS for v in os.listdir(f"{scratch}/out/state/open") if v == "v=5"
               for p in os.listdir(f"{scratch}/out/state/open/{v}") if p.startswith("_part="))


def test_stuck_spans(spark):
    assert_matches(user.sensor_stuck_spans_job(spark, FOLDER), FOLDER, user.SENSOR_STUCK_SPANS_SQL)
    readings = spark.createDataFrame([(i, "a", t, None if i < 5 else i) for i, t in enumerate([7, 7, 7, 7, 7, 8])], schemas.SENSOR_READINGS)
    spans = user.table_function_per_key(readings, user.StuckSpans, ["id"], "seq", (
        "id string, a bigint, b bigint, c bigint, d bigint, e bigint, f bigint"))
    assert [tuple(r) for r in spans.collect()] == [("a", 0, 4, 7, 5, None, None)]


@pytest.mark.parametrize("share", [0.0, 0.3])
def test_a_fold_goes_on_where_history_ended(spark, scratch, share):
    inp = f"{scratch}/in"
    seqs = sorted(r[0] for r in spark.read.parquet(source("sensor_readings")).select("seq").collect())
    since = seqs[int(share * len(seqs))]
    for files in ({"first": 2}, {"start": 2}):
        split_table(source("sensor_readings"), inp, 4, **files)
        rows = folds.run_sensor_smoothing(spark, source("sensor_readings"), inp, since, f"{scratch}/out", f"{scratch}/ck",
                                          files_per_trigger=1)
    assert_matches(rows, FOLDER, folds.SENSOR_SMOOTHING_SQL)


class Stumbling(delivery.BatchFolder):
    """Fails in the middle of the second batch until the file ``mended`` exists."""

    @classmethod
    def name(cls):
        return "stumbling"

    def streamWriter(self, schema, overwrite):
        path = self.options["path"]

        class Writer(delivery.BatchFolderWriter):
            def write(self, iterator):
                staged = super().write(iterator)
                if os.path.exists(f"{path}/batches/0.json") and not os.path.exists(f"{path}/mended"):
                    raise OSError("the sink is down")
                return staged

        return Writer(path)


def test_a_failed_batch_leaves_nothing_and_comes_again(spark, scratch):
    inp, path = f"{scratch}/in", f"{scratch}/orders"
    split_table(source("payrolls"), inp, 3, order="payroll_id")

    def run():
        delivery.run_payroll_delivery(spark, inp, f"{scratch}/ck", Stumbling, {"path": path}, files_per_trigger=1)

    with pytest.raises(Exception, match="the sink is down"):
        run()
    first = delivery.delivered_batches(spark, path, delivery.ORDER_ROW)
    assert first.count() > 0 and os.listdir(f"{path}/batches") == ["0.json"]
    open(f"{path}/mended", "w").close()
    run()
    whole = delivery.delivered_batches(spark, path, delivery.ORDER_ROW)
    assert_matches(whole, FOLDER, delivery.PAYROLL_DELIVERY_SQL)
    # A batch that is committed again replaces its own rows.
    table = spark.read.schema(delivery.ORDER_ROW).parquet(f"{path}/files").limit(1).toArrow()
    writer = delivery.BatchFolderWriter(path)
    writer.commit([writer.write(iter(table.to_batches())), None], 0)
    again = delivery.delivered_batches(spark, path, delivery.ORDER_ROW)
    assert again.count() == whole.count() - first.count() + 1


def test_stuck_spans_go_on_from_batch_to_batch():
    # Made-up readings: spans that touch, cross or fill the batches a sensor's rows are cut into.
    temperatures = [7] * 5 + [8, 7, 7] + [9] * 12 + [7, 8, 7] + [5] * 4 + [6] * 5
    rows = pa.RecordBatch.from_pylist([{"seq": i, "id": None, "temperature": t, "event_time": None if t == 7 else 100 - i}
                                       for i, t in enumerate(temperatures)], pa.schema(
        [("seq", pa.int64()), ("id", pa.string()), ("temperature", pa.int64()), ("event_time", pa.int64())]))
    for size in range(1, len(temperatures) + 1):
        spans = user.StuckSpans()
        found = [s for at in range(0, rows.num_rows, size) for s in spans.eval(rows.slice(at, size))] + list(spans.terminate())
        assert found == [(None, 0, 4, 7, 5, None, None), (None, 8, 19, 9, 12, 81, 92), (None, 27, 31, 6, 5, 69, 73)]
