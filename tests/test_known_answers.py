"""Small hand-made inputs with known answers, built in the test, for each operator."""

from pyspark.sql import functions as F

from tidemark.functions.render import word_record_line
from tidemark.functions.text import parse_kv, space_tokens, word_tokens
from tidemark.operators import event_time as et
from tidemark.operators import rolling, windows
from tidemark.operators.aggregates import keyed_best, keyed_int_average
from tidemark.operators.transforms import filter_rows, flatten_records, map_project, repeat_rows
from tidemark.operators.user import fold_per_key, keyed_process, silent_processor

WORDS = "seq bigint, count int, word string, frequency int"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def words_df(spark, data):
    return spark.createDataFrame([(i + 1, *t) for i, t in enumerate(data)], WORDS)


def test_map_filter_repeat_keying(spark):
    df = words_df(spark, [(1, "Hello", 1), (2, "Hello", 2), (3, "Hello", 3), (1, "World", 3)])
    assert rows(map_project(df, "count", "word", "frequency"), "count", "word", "frequency") == \
        sorted([(1, "Hello", 1), (2, "Hello", 2), (3, "Hello", 3), (1, "World", 3)])
    assert rows(filter_rows(df, F.col("count") <= 1), "count", "word", "frequency") == \
        [(1, "Hello", 1), (1, "World", 3)]
    twice = repeat_rows(df, 2)
    assert twice.count() == 8
    assert rows(twice.filter("seq = 1"), "copy", "word") == [(1, "Hello"), (2, "Hello")]
    silent = keyed_process(df, ["count"], silent_processor, "count int, word string, frequency int")
    assert silent.count() == 0


def test_printed_form(spark):
    df = words_df(spark, [(1, "Hello", 1), (-2, None, 5)])
    assert rows(df.select("seq", word_record_line().alias("t")), "seq", "t") == [
        (1, "MyWordCount{count=1, word='Hello', frequency=1}"),
        (2, "MyWordCount{count=-2, word='null', frequency=5}")]


def test_rolling_max_keeps_first_row_fields(spark):
    df = words_df(spark, [(1, "Hello", 1), (2, "Hello", 2), (3, "Hello", 1), (1, "World", 1)])
    out = rolling.rolling_on_first(df, ["word"], "seq", "frequency", ["count", "word"], kind="max")
    assert rows(out, "seq", "count", "word", "frequency") == [
        (1, 1, "Hello", 1), (2, 1, "Hello", 2), (3, 1, "Hello", 2), (4, 1, "World", 1)]


def test_rolling_max_by_returns_whole_rows(spark):
    df = words_df(spark, [(1, "Hello", 1), (2, "Hello", 2), (3, "Hello", 1), (1, "World", 1)])
    out = rolling.rolling_best(df, ["word"], "seq", "frequency", ["count", "frequency"])
    assert rows(out, "seq", "best_count", "best_frequency") == [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 1, 1)]


def test_first_seen_re_emits_the_first_record(spark):
    df = words_df(spark, [(1, "Hello", 1), (2, "Hello", 2), (3, "Hello", 1), (1, "World", 1)])
    out = rolling.first_seen(df, ["word"], "seq", ["count", "frequency"])
    assert rows(out, "seq", "first_seq", "first_count", "first_frequency") == [
        (1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1), (4, 4, 1, 1)]


def test_rolling_reduce_and_user_fold_agree(spark):
    df = words_df(spark, [(1, "One", 1), (1, "Two", 2), (3, "Three", 3), (4, "Four", 4)])
    out = rolling.rolling_on_first(df, ["count"], "seq", "frequency", ["count", "word"], kind="sum")
    want = [(1, 1, "One", 1), (2, 1, "One", 3), (3, 3, "Three", 3), (4, 4, "Four", 4)]
    assert rows(out, "seq", "count", "word", "frequency") == want
    folded = fold_per_key(df.withColumn("frequency", F.col("frequency").cast("bigint")), ["count"], "seq",
                          lambda acc, row: {**acc, "frequency": acc["frequency"] + row["frequency"]},
                          "seq bigint, count int, word string, frequency bigint")
    assert rows(folded, "seq", "count", "word", "frequency") == want


def test_text_tokenisers(spark):
    lines = spark.createDataFrame([(1, "Who's there?"), (2, "I think I hear them. Stand, ho! Who's there?")],
                                  "seq bigint, line string")
    toks = lines.select(F.explode(space_tokens("line")).alias("t"))
    assert toks.count() == 11
    counts = dict(rows(toks.groupBy("t").count(), "t", "count"))
    assert counts["Who's"] == 2 and counts["there?"] == 2 and counts["I"] == 2 and counts["ho!"] == 1
    words = lines.select(F.explode(word_tokens("line")).alias("w"))
    assert words.count() == 13
    wc = dict(rows(words.groupBy("w").count(), "w", "count"))
    assert wc == {"who": 2, "s": 2, "there": 2, "i": 2, "think": 1, "hear": 1, "them": 1, "stand": 1, "ho": 1}


def test_space_split_edges(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b ",), (" a",), ("a\tb c\r",)], "line string")
    got = {r["line"]: list(r["t"]) for r in df.select("line", space_tokens("line").alias("t")).collect()}
    assert got == {"": [""], "   ": [], "a  b ": ["a", "", "b"], " a": ["", "a"], "a\tb c\r": ["a\tb", "c\r"]}


def test_parse_edges(spark):
    cases = {"a,1": ("a", 1, None), "a,+1": ("a", 1, None), "a,1,": ("a", 1, None), ",1": ("", 1, None),
             "a,": (None, None, "field_count"), "a,,1": (None, None, "field_count"),
             ",,": (None, None, "field_count"), "": (None, None, "field_count"),
             "a, 1": (None, None, "bad_integer"), "a,1.0": (None, None, "bad_integer"),
             "a,x": (None, None, "bad_integer"), "a,2147483648": (None, None, "bad_integer"),
             "a,-2147483648": ("a", -2147483648, None), "a,1\r": (None, None, "bad_integer"),
             "a,١": (None, None, "bad_integer")}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: (r["p"]["key"], r["p"]["value"], r["p"]["reason"])
           for r in df.select("line", parse_kv("line").alias("p")).collect()}
    assert got == cases


def test_salaries(spark):
    pay = spark.createDataFrame([(1, [(1, 1000), (1, 100), (2, 200), (1, 300)])],
                                "payroll_id bigint, employments array<struct<shop_id:int,salary:int>>")
    flat = flatten_records(pay, "employments", ["payroll_id"])
    assert rows(flat, "position", "shop_id", "salary", "one") == [
        (1, 1, 1000, 1), (2, 1, 100, 1), (3, 2, 200, 1), (4, 1, 300, 1)]
    avg = keyed_int_average(flat, ["shop_id"], "salary", "n", "total", "avg")
    assert rows(avg, "shop_id", "n", "total", "avg") == [(1, 3, 1400, 466), (2, 1, 200, 200)]
    run = rolling.rolling_int_average(flat, ["shop_id"], "position", "salary")
    assert rows(run, "position", "avg") == [(1, 1000), (2, 550), (3, 200), (4, 466)]


def test_negative_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, "k", -3), (2, "k", -4)], "seq bigint, k string, v int")
    assert rows(keyed_int_average(df, ["k"], "v", "n", "t", "a"), "a") == [(-3,)]
    assert rows(rolling.rolling_int_average(df, ["k"], "seq", "v"), "seq", "avg") == [(1, -3), (2, -3)]


def _kv(spark, lines):
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "seq bigint, line string")
    p = df.select("seq", parse_kv("line").alias("p"))
    return p.select("seq", "p.key", "p.value").filter("p.reason IS NULL")


def test_count_windows(spark):
    recs = _kv(spark, ["one,1", "one,2", "two,3", "two,2", "two,1", "two,0", "two,4"])
    overall = windows.count_window_best(recs, [], "seq", 5, "value", ["key", "value"])
    assert rows(overall, "key", "value") == [("two", 3)]
    keyed = windows.count_window_best(recs, ["key"], "seq", 5, "value", ["value"])
    assert rows(keyed, "key", "value") == [("two", 4)]


def _timed(spark, data):
    return spark.createDataFrame(
        [(i + 1, k, v, s) for i, (k, v, s) in enumerate(data)], "seq bigint, key string, value int, sec bigint"
    ).withColumn("ts", F.timestamp_seconds(F.col("sec") + F.lit(1704067200)))


def test_time_windows(spark):
    df = _timed(spark, [("one", 1, 0), ("one", 2, 1), ("two", 3, 2), ("two", 2, 3)])
    overall = windows.tumbling_best(df, [], "ts", "10 seconds", "value", "seq", ["key", "value"])
    assert rows(overall, "key", "value") == [("two", 3)]
    per_key = windows.tumbling_best(df, ["key"], "ts", "10 seconds", "value", "seq", ["value"])
    assert rows(per_key, "key", "value") == [("one", 2), ("two", 3)]
    sums = windows.tumbling_sum_first(df, "ts", "5 seconds", "value", "seq", ["key"])
    assert rows(sums, "key", "value_sum") == [("one", 8)]
    sliding_all = windows.sliding_best(df, [], "ts", "10 seconds", "1 second", "value", "seq", ["key", "value"])
    assert sliding_all.count() == 13
    sliding_keyed = windows.sliding_best(df, ["key"], "ts", "10 seconds", "1 second", "value", "seq", ["value"])
    assert sliding_keyed.count() == 22
    start = F.unix_timestamp("window_start") - F.lit(1704067200)
    got = dict(rows(sliding_all.select(start.alias("s"), "value"), "s", "value"))
    assert got[-9] == 1 and got[-8] == 2 and got[0] == 3 and got[3] == 2


def test_ties_and_window_edge(spark):
    df = _timed(spark, [("a", 5, 1), ("b", 5, 2), ("c", 1, 10)])
    first = windows.tumbling_best(df, [], "ts", "10 seconds", "value", "seq", ["key"])
    assert rows(first, "key") == [("a",), ("c",)]
    best = keyed_best(df.withColumn("g", F.lit(1)), ["g"], "value", "seq", ["key"], ties="last")
    assert rows(best, "key") == [("b",)]


SENSOR = "seq bigint, id string, temperature bigint, event_time bigint"


def test_sensor_watermarks_and_alert(spark):
    base = 1639554680000
    offsets = [7, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 2, 1]
    df = spark.createDataFrame([(i + 1, "2", 10 + i, base + 1000 * o) for i, o in enumerate(offsets)], SENSOR)
    marked = et.with_watermark(df, "seq", "event_time", 1000)
    wm = dict(rows(marked, "seq", "watermark_ms"))
    assert [None if wm[s] is None else (wm[s] - base) // 1000 for s in range(1, 15)] == \
        [None, 6, 6, 6, 6, 6, 6, 6, 6, 7, 8, 9, 10, 10]
    late = marked.select("seq", et.late_flag("event_time", "watermark_ms").alias("late"))
    assert [s for s, flag in rows(late, "seq", "late") if flag] == [2, 3, 4, 5, 6, 7, 13, 14]
    alerts = et.rising_alerts(marked, ["id"], "seq", "temperature", "watermark_ms", 10_000)
    final = marked.agg(F.max("watermark_ms")).scalar()
    done = et.mark_fired_at_end(alerts, final)
    assert rows(done, "armed_seq", "deadline_ms", "fired_at_end") == [(2, 1639554696000, True)]
    trend = rolling.with_previous(df, ["id"], "seq", "temperature", "prev")
    kinds = rows(trend.select(rolling.classify_trend("temperature", "prev").alias("t")).groupBy("t").count(),
                 "t", "count")
    assert kinds == [("first", 1), ("rise", 13)]


def test_alert_branches(spark):
    data = [(5, 0), (4, 1), (6, 2), (3, 3), (7, 4), (7, 20), (8, 21), (1, 40), (2, 41)]
    df = spark.createDataFrame([(i + 1, "k", v, s * 1000) for i, (v, s) in enumerate(data)], SENSOR)
    marked = et.with_watermark(df, "seq", "event_time", 1000)
    alerts = et.rising_alerts(marked, ["id"], "seq", "temperature", "watermark_ms", 10_000)
    done = et.mark_fired_at_end(alerts, marked.agg(F.max("watermark_ms")).scalar())
    assert rows(done, "armed_seq", "deadline_ms", "fired_at_end") == [(5, 12000, False), (9, 49000, True)]


def test_batch_entry_points_write_and_rerun(spark, scratch, tiny_dir):
    import os

    from tidemark.jobs import payroll, text
    from tests.oracle import assert_matches
    counts = text.run_word_count(spark, os.path.join(tiny_dir, "text_lines.parquet"), f"{scratch}/wc",
                                 f"{scratch}/wc-ck")
    assert_matches(counts, tiny_dir, text.WORD_COUNT_BATCH_JOB_SQL)
    again = text.run_word_count(spark, os.path.join(tiny_dir, "text_lines.parquet"), f"{scratch}/wc",
                                f"{scratch}/wc-ck")
    assert again.count() == counts.count()
    shops = payroll.run_shop_average_salary(spark, os.path.join(tiny_dir, "payrolls.parquet"), f"{scratch}/shops",
                                            f"{scratch}/shops-ck")
    assert_matches(shops, tiny_dir, payroll.SHOP_AVERAGE_SALARY_JOB_SQL)
    text.run_text_file_export(spark, os.path.join(tiny_dir, "text_lines.parquet"), f"{scratch}/export")
    back = spark.read.text(f"{scratch}/export")
    assert back.count() >= text.text_file_export(spark, tiny_dir).count()
