"""The alert operators equal a direct row-by-row model of the rule on random readings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import event_time as et

DELAY, HORIZON = 1000, 10_000


def model(readings, per_key_clock):
    """Walk rows in seq order with explicit state, as a stream processor would."""
    prev, armed, clock_all, clock_key, alerts, fired = {}, {}, None, {}, [], {}
    rows = []
    for seq, key, temp, t in readings:
        base = clock_key.get(key) if per_key_clock else clock_all
        clock = None if base is None else base - DELAY
        rows.append((seq, key, clock))
        p = prev.get(key)
        if p is not None and temp < p:
            if key in armed:
                a_seq, deadline = armed.pop(key)
                if clock >= deadline:
                    alerts.append((key, a_seq, deadline))
                    fired[a_seq] = True
        elif p is not None and temp > p and key not in armed:
            armed[key] = (seq, clock + HORIZON)
        prev[key] = temp
        clock_all = t if clock_all is None else max(clock_all, t)
        clock_key[key] = t if key not in clock_key else max(clock_key[key], t)
    for key, (a_seq, deadline) in armed.items():
        alerts.append((key, a_seq, deadline))
    out = []
    for key, a_seq, deadline in alerts:
        later = [c for s, k, c in rows if s > a_seq and (k == key or not per_key_clock) and c is not None]
        out.append((key, a_seq, deadline, not any(c >= deadline for c in later)))
    return sorted(out, key=repr)


READINGS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6), st.integers(0, 40)),
                    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=READINGS, per_key=st.booleans(), bucket_rows=st.integers(1, 50))
def test_alerts_equal_row_model(spark, data, per_key, bucket_rows):
    readings = [(i * 3 + 1, k, temp, sec * 1000) for i, (k, temp, sec) in enumerate(data)]
    df = spark.createDataFrame(readings, "seq bigint, id string, temperature bigint, event_time bigint")
    keys = ["id"] if per_key else []
    marked = et.with_watermark(df, "seq", "event_time", DELAY, keys=keys, rows_per_bucket=bucket_rows)
    alerts = et.rising_alerts(marked, ["id"], "seq", "temperature", "watermark_ms", HORIZON, rows_per_bucket=bucket_rows)
    if per_key:
        final = marked.groupBy("id").agg(F.max("watermark_ms").alias("final_clock"))
        done = et.mark_fired_at_end(alerts, final, ["id"])
    else:
        done = et.mark_fired_at_end(alerts, marked.agg(F.max("watermark_ms")).scalar())
    got = sorted((tuple(r) for r in done.select("id", "armed_seq", "deadline_ms", "fired_at_end").collect()),
                 key=repr)
    assert got == model(readings, per_key)
