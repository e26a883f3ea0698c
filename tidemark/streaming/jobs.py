"""Streaming jobs. Each ``run_*`` entry point takes input, output and checkpoint locations.

Two shapes are used:

* **Spark-managed state** where the result is an aggregate per key: a
  streaming ``groupBy`` keeps the state, ``update`` output mode emits the
  changed rows, and ``foreachBatch`` merges them into the result table.
* **Ordered per-batch state** where a result depends on arrival order (running
  totals, count windows, first-seen records): ``foreachBatch`` runs the batch
  operators over the micro-batch, seeded by carried tables (per-key totals,
  the open count window, window bests, the largest ``seq`` seen) that are
  saved per batch id. Time windows use this shape too: the batch plan first
  reduces lines to one per second, which Spark's stateful window operator
  cannot, and merging bests by ``max`` keeps every late line. Deliveries are
  de-duplicated by the ``seq`` numbers really seen, kept in a plain table. Jobs whose result depends on
  order write rows that arrive behind their place to a ``late`` table.

The ``(spark, data_dir)`` functions replay a stored table as the stream, run
the job to completion in fresh folders under the session's checkpoint folder
and return what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.ordering import best_key, trunc_div
from tidemark.functions.random import uniform_weight
from tidemark.functions.render import labelled, tuple_line
from tidemark.jobs.kv import kv_sliding_max, kv_tumbling_max_all, parsed_lines
from tidemark.jobs.payroll import employment_entries
from tidemark.jobs.text import word_table
from tidemark.plans import prefix
from tidemark.session import fresh_dir, prepare_streaming, table_path
from tidemark.sources import schemas
from tidemark.streaming.sources import FILE_NO_SHIFT, LINE_BATCH_BYTES, line_files, replay, with_line_numbers
from tidemark.streaming.store import BatchStore, KeyedState


def run_to_end(writer: DataStreamWriter, path: str | None = None) -> None:
    """Start with ``availableNow``: process everything present, then stop by itself."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def upsert_into(table: KeyedState, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing the rows of the batch's keys in ``table``.

    Keys compare null-safely. Only the parts of the table that hold these keys
    are rewritten, under the batch id, so a replayed batch does the same again.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = f"{table.name}_changes"
        table.store.save(changes, batch_id, batch)  # runs the stateful aggregate once for all uses below
        batch = table.store.previous(changes, batch_id + 1, batch.schema)
        prev = table.of(batch, batch_id)
        incoming = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys])
        kept = prev.join(incoming, [prev[k].eqNullSafe(incoming[f"_b_{k}"]) for k in keys], "left_anti")
        table.save(batch_id, kept.unionByName(batch.select(*prev.columns)))
    return merge


# --- replay -----------------------------------------------------------------

def run_replay_roundtrip(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                         files_per_trigger: int = 1) -> None:
    """Replay stored readings as a finite stream (declared schema) into a Parquet table."""
    stream = replay(spark, input_path, schemas.SENSOR_READINGS, files_per_trigger)
    run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_path), output_path)


def replay_stream_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "replay")
    run_replay_roundtrip(spark, table_path(data_dir, "sensor_readings"), out, ck)
    return spark.read.schema(schemas.SENSOR_READINGS).parquet(out)


REPLAY_ROUNDTRIP_SQL = "SELECT seq, id, temperature, event_time FROM sensor_readings"


# --- keyed upserts with Spark-managed state ---------------------------------

def run_sensor_latest_upsert(spark: SparkSession, input_path: str, output_root: str,
                             checkpoint_path: str) -> DataFrame:
    """Keep each sensor's latest reading by event time (largest seq on ties), merged per batch."""
    prepare_streaming(spark)
    stream = replay(spark, input_path, schemas.SENSOR_READINGS).filter(
        F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
    latest = stream.groupBy("id").agg(F.max(F.struct("event_time", "seq", "temperature")).alias("_l"))
    rows = latest.select("id", F.col("_l.seq").alias("seq"), F.col("_l.temperature").alias("temperature"),
                         F.col("_l.event_time").alias("event_time"))
    store = BatchStore(spark, output_root, checkpoint_path)
    table = KeyedState(store, "latest", "id string, seq bigint, temperature bigint, event_time bigint", ["id"])
    run_to_end(rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
               .foreachBatch(upsert_into(table, ["id"])))
    return table.all()


def sensor_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "sensor-latest")
    return run_sensor_latest_upsert(spark, table_path(data_dir, "sensor_readings"), out, ck)


SENSOR_LATEST_SQL = """
WITH l AS (SELECT id, max({'e': event_time, 's': seq, 't': temperature}) AS l FROM sensor_readings
           WHERE event_time IS NOT NULL AND temperature IS NOT NULL GROUP BY id)
SELECT id, l.s AS seq, l.t AS temperature, l.e AS event_time FROM l
"""


def run_word_count_upsert(spark: SparkSession, input_path: str, output_root: str,
                          checkpoint_path: str) -> DataFrame:
    """Lower-case word counts over a stream of lines, merged into a table keyed by word."""
    prepare_streaming(spark)
    lines = replay(spark, input_path, schemas.TEXT_LINES)
    counts = word_table(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    store = BatchStore(spark, output_root, checkpoint_path)
    table = KeyedState(store, "counts", "word string, count bigint", ["word"])
    run_to_end(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
               .foreachBatch(upsert_into(table, ["word"])))
    return table.all()


def word_count_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "word-count")
    return run_word_count_upsert(spark, table_path(data_dir, "text_lines"), out, ck)


def run_shop_salary_upsert(spark: SparkSession, input_path: str, output_root: str,
                           checkpoint_path: str) -> DataFrame:
    """Per-shop salaried entries and 64-bit totals over a stream of payrolls, merged by shop."""
    prepare_streaming(spark)
    payrolls = replay(spark, input_path, schemas.PAYROLLS)
    sums = employment_entries(payrolls).groupBy("shop_id").agg(
        F.count("salary").alias("employees"), F.sum(F.col("salary").cast("bigint")).alias("total_salary"))
    store = BatchStore(spark, output_root, checkpoint_path)
    table = KeyedState(store, "shops", "shop_id int, employees bigint, total_salary bigint", ["shop_id"])
    run_to_end(sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
               .foreachBatch(upsert_into(table, ["shop_id"])))
    return table.all().withColumn("avg_salary", trunc_div("total_salary", "employees"))


def shop_average_salary_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "shop-salary")
    return run_shop_salary_upsert(spark, table_path(data_dir, "payrolls"), out, ck)


# --- windows over 'key,integer' lines, merged batch by batch -------------------

WINDOW_ROW = "window_start timestamp, window_end timestamp, key string, value int, seq bigint"


def merge_best(carried: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per window key, the better of the carried and the incoming best line (largest value, earliest seq).

    One full outer join on the (null-safe) keys; ``_touched`` marks windows the
    incoming rows reached. Taking the better line is idempotent and
    order-free, so a line counts however late it arrives and a replayed batch
    changes nothing.
    """
    payload = [c for c in incoming.columns if c not in keys]
    rank = best_key("value", "seq", {c: F.col(c) for c in payload})
    old = carried.select(*[F.col(k).alias(f"_o_{k}") for k in keys], rank.alias("_old"))
    new = incoming.select(*keys, rank.alias("_new"))
    cond = [new[k].eqNullSafe(old[f"_o_{k}"]) for k in keys]
    joined = new.join(old, cond, "full_outer")
    best = F.greatest("_new", "_old")
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_o_{k}")).alias(k) for k in keys],
                         *[best.getField(c).alias(c) for c in payload],
                         F.col("_new").isNotNull().alias("_touched"))


def _windows(store: BatchStore, name: str, schema: str, keys: list[str]) -> KeyedState:
    """Windows are stored by their hour, so those that time has passed are left alone."""
    return KeyedState(store, name, schema, keys, F.floor(F.unix_seconds("window_start") / 3600))


def _window_branch(store: BatchStore, windows: KeyedState, label: str, keys: list[str], incoming: DataFrame, batch_id: int) -> None:
    begun = windows.begun(batch_id)
    if begun:
        incoming.persist()
    before = windows.of(incoming, batch_id)
    windows.save(batch_id, merge_best(before, incoming, keys) if begun else incoming)
    text = labelled(label, tuple_line("window_start", "window_end", "key", "value", "seq"))
    store.replace_parts(f"{label}_text", windows.written(batch_id).select(text.alias("value"), windows.part.alias("hour")), "hour")
    incoming.unpersist()


def parsed_batch(store: BatchStore, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The batch's lines, parsed and cached, and the valid ones; the others go to the ``rejects`` table."""
    parsed = parsed_lines(batch)
    parsed.persist()
    store.emit("rejects", batch_id, parsed.filter(F.col("reason").isNotNull()).select("seq", "line", "reason"))
    valid = parsed.filter(F.col("reason").isNull()).select("seq", "key", "value", "received_at")
    return parsed, valid


def run_kv_tumbling_window(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Per 10-second receipt window, the line with the largest value; rejects to their own table.

    Each micro-batch finds its own window bests with the batch plan and merges
    them into the window table, so every line counts however late it arrives.
    The ``window_text`` sink holds one line per window, by hour; a batch
    rewrites the hours it touches.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    windows = _windows(store, "windows", WINDOW_ROW, ["window_start"])

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed, valid = parsed_batch(store, batch, batch_id)
        _window_branch(store, windows, "window", ["window_start"], kv_tumbling_max_all(valid), batch_id)
        parsed.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.KV_LINES, files_per_trigger), checkpoint_path, process)
    return windows.all()


def kv_tumbling_window_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "kv-tumbling")
    return run_kv_tumbling_window(spark, table_path(data_dir, "kv_lines"), out, ck)


SLIDING_ROW = ("window_start timestamp, window_end timestamp, window_key string, key string, value int, "
               "seq bigint")


def run_kv_sliding_window(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Every second, the largest value of the last 10 s, overall ('all') and per key ('keyed').

    Each micro-batch reduces its lines to one best line per second (and key)
    before spreading them over the ten windows that cover each second, then
    merges the window bests of each branch into that branch's table and
    rewrites the hours it touches in the branch's labelled text sink.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    keys_of = {"all": ["window_start"], "keyed": ["window_start", "window_key"]}
    windows = {branch: _windows(store, branch, SLIDING_ROW, keys) for branch, keys in keys_of.items()}

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed, valid = parsed_batch(store, batch, batch_id)
        both = kv_sliding_max(valid.select("seq", "key", "value", "received_at"))
        for branch, keys in keys_of.items():
            incoming = both.filter(F.col("branch") == branch).select(
                "window_start", "window_end", "window_key", "key", "value", "seq")
            _window_branch(store, windows[branch], branch, keys, incoming, batch_id)
        parsed.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.KV_LINES, files_per_trigger), checkpoint_path, process)
    all_keys, keyed = (table.all().select(F.lit(branch).alias("branch"), "*") for branch, table in windows.items())
    return all_keys.unionByName(keyed)


def kv_sliding_window_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "kv-sliding")
    return run_kv_sliding_window(spark, table_path(data_dir, "kv_lines"), out, ck)


# --- ordered per-batch state ------------------------------------------------

SEEN_SCHEMA = "max_seq bigint"


def fresh_rows(store: BatchStore, batch: DataFrame, batch_id: int, seq: str = "seq") -> tuple[DataFrame, object]:
    """Rows of the batch for a job that depends on order: those with ``seq`` above the largest seen.

    Returns the rows and the largest ``seq`` seen before this batch (None at
    first). A row that arrives behind the largest ``seq`` has missed its
    place, as ``run_ordered`` has dropped those of earlier batches; such rows go to the ``late`` table, once each.
    """
    last = store.previous("seen", batch_id, SEEN_SCHEMA).agg(F.max("max_seq")).first()[0]
    if last is None:
        return batch, last
    store.emit("late", batch_id, batch.filter(F.col(seq) <= F.lit(last)).dropDuplicates([seq]))
    return batch.filter(F.col(seq) > F.lit(last)), last


def save_seen(store: BatchStore, batch_id: int, rows: DataFrame, last, seq: str = "seq") -> None:
    top = rows.agg(F.max(seq).alias("m")).select(F.greatest(F.col("m"), F.lit(last).cast("bigint")).alias("max_seq"))
    store.save("seen", batch_id, top)


def first_deliveries(store: BatchStore, batch: DataFrame, batch_id: int, once: str, copies: bool = False) -> DataFrame:
    """One row of the batch, or with ``copies`` all, for each value of ``once`` that no earlier batch has delivered.

    The values delivered are kept in the ``delivered`` table. Of earlier batches, only values
    within the range of this batch are looked at, which are few where rows arrive about in order.
    """
    rows = batch if copies else batch.repartition(once).dropDuplicates([once])
    if not store.begun("delivered", batch_id):
        return rows
    least, most = batch.agg(F.min(once), F.max(once)).first()
    earlier = store.output("delivered", batch.select(once).schema, before=batch_id).select(F.col(once).alias("_before"))
    earlier = earlier.where(F.col("_before").between(F.lit(least), F.lit(most)) | F.col("_before").isNull())
    return rows.join(earlier, F.col(once).eqNullSafe(F.col("_before")), "left_anti")


def run_ordered(store: BatchStore, stream: DataFrame, checkpoint_path: str, process: Callable[[DataFrame, int], None],
                once: str | None = "seq", copies: bool = False) -> None:
    """Run ``process(batch, batch_id)`` over every micro-batch of rows not delivered before, cached while it runs.

    Deliveries are told by the column ``once``, see ``first_deliveries``; None takes all rows.
    With ``copies``, rows repeated within a batch stay: ``process`` drops them where it sorts the batch anyway.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(store, batch, batch_id, once, copies) if once else batch
        batch.persist()
        try:
            if once:
                store.emit("delivered", batch_id, batch.select(once))
            process(batch, batch_id)
        finally:
            batch.unpersist()
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(each))


def run_kv_running_total(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """For every valid line, its key's running total so far, one row per line, in ``seq`` order."""
    store = BatchStore(spark, output_root, checkpoint_path)
    state = KeyedState(store, "totals", "key string, total bigint", ["key"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, last = fresh_rows(store, batch, batch_id)
        valid = parsed_lines(rows).where("reason IS NULL").select("seq", "key", "value")
        valid.persist()  # the prefix looks at its rows several times, and parsing costs more than all of that
        ran = prefix.with_running(valid, ["key"], "seq", [prefix.running_sum("_sum", F.col("value").cast("bigint"))])
        totals = state.of(valid, batch_id)
        ran = ran.join(totals, "key", "left").select(
            "seq", "key", "value", (F.col("_sum") + F.coalesce("total", F.lit(0))).alias("running_total"))
        ran.persist()
        store.emit("rows", batch_id, ran)
        newest = ran.groupBy("key").agg(F.max_by("running_total", "seq").alias("total"))
        state.save(batch_id, newest.unionByName(totals.join(newest, "key", "left_anti")))
        save_seen(store, batch_id, rows, last)
        ran.unpersist()
        valid.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.KV_LINES, files_per_trigger), checkpoint_path, process)
    return store.output("rows", "seq bigint, key string, value int, running_total bigint")


def kv_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "kv-running")
    return run_kv_running_total(spark, table_path(data_dir, "kv_lines"), out, ck)


KV_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT DISTINCT seq, line FROM kv_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM d),
v AS (SELECT seq, fields[1] AS key, TRY_CAST(fields[2] AS INTEGER) AS value FROM f
      WHERE len(fields) = 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
        AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL)
SELECT seq, key, value,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM v
"""


def run_labelled_export(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                        label: str = "keyed", files_per_trigger: int | None = None) -> DataFrame:
    """Append valid records to a text folder as ``label> (key,value)`` lines."""
    store = BatchStore(spark, output_root, checkpoint_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = parsed_lines(batch).filter(F.col("reason").isNull())
        out = valid.select("seq", labelled(label, tuple_line("key", "value")).alias("text"))
        out.persist()
        store.emit("text", batch_id, out.select(F.col("text").alias("value")), fmt="text")
        store.emit("rows", batch_id, out)
        out.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.KV_LINES, files_per_trigger), checkpoint_path, process)
    return store.output("rows", "seq bigint, text string")


def labelled_stream_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "labelled-export")
    return run_labelled_export(spark, table_path(data_dir, "kv_lines"), out, ck)


LABELLED_EXPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, line FROM kv_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM d)
SELECT seq, 'keyed> (' || fields[1] || ',' || CAST(TRY_CAST(fields[2] AS INTEGER) AS VARCHAR) || ')' AS text
FROM f WHERE len(fields) = 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
  AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL
"""


#: Per key: valid lines seen, and the open window's number, lines and best line (null where the last window is full).
OPEN_WINDOW_SCHEMA = ("window_key string, seen bigint, window_no bigint, n bigint, "
                      "best struct<_has:boolean,_v:int,_o0:bigint,key:string,value:int,seq:bigint>")


def run_kv_count_window(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                        n: int = 5, files_per_trigger: int | None = None) -> DataFrame:
    """``count_windows`` over stored 'key,integer' lines."""
    return count_windows(replay(spark, input_path, schemas.KV_LINES, files_per_trigger), output_root, checkpoint_path, n)


def run_kv_text_window(spark: SparkSession, folder: str, output_root: str, checkpoint_path: str,
                       n: int = 5) -> DataFrame:
    """``count_windows`` over a growing folder of numbered text files, in (file, line) order.

    All files present make one batch, because file dates need not follow file numbers.
    """
    best = count_windows(line_files(spark, folder), output_root, checkpoint_path, n, once=None, placed=lambda batch: with_line_numbers(
        batch).select(F.col("arrival").alias("seq"), "line"))
    return best.select("branch", "window_key", "window_no", "key", "value",
                       F.shiftright("seq", FILE_NO_SHIFT).alias("file_no"),
                       (F.col("seq") % (1 << FILE_NO_SHIFT)).alias("line_no"))


def run_line_ingest(spark: SparkSession, folder: str, output_root: str, checkpoint_path: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Store the lines of a growing folder of numbered text files with a stable arrival number each.

    Batches hold ``files_per_trigger`` files or else, as each costs about a second, as many as make ``LINE_BATCH_BYTES``.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    run_ordered(store, line_files(spark, folder, files_per_trigger, LINE_BATCH_BYTES), checkpoint_path,
                lambda batch, batch_id: store.emit("lines", batch_id, with_line_numbers(batch)), once=None)
    return store.output("lines", "file_no bigint, line_no bigint, arrival bigint, line string")


def with_seen(rows: DataFrame, seen: DataFrame, keyed: bool) -> DataFrame:
    """Add how many lines of each row's key were ``seen`` before.

    Without keys all rows have one null key, and a shuffle by it would put them in one task; so its only row goes to them.
    """
    seen = (seen if keyed else F.broadcast(seen)).withColumnRenamed("window_key", "_sk")
    return rows.join(seen, rows["window_key"].eqNullSafe(F.col("_sk")), "left")


def count_windows(lines: DataFrame, output_root: str, checkpoint_path: str, n: int = 5, once: str | None = "seq",
                  placed: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Best line of every ``n`` consecutive valid lines, overall ('all') and per key ('keyed').

    ``lines`` is a stream with ``seq``, the place of arrival, and ``line``; where places are only known within a
    batch, ``placed`` adds them, and ``once`` names the column that tells repeated deliveries, if there are any.
    Carried between batches, per branch and key: how many valid lines were seen
    and the open (incomplete) window's count and best row - never more than one
    small row per key. A window completed across a batch boundary is emitted
    by the batch that completes it.
    """
    store = BatchStore(lines.sparkSession, output_root, checkpoint_path)
    states = {name: KeyedState(store, f"{name}_open", OPEN_WINDOW_SCHEMA, ["window_key"]) for name in ("all", "keyed")}

    def branch(valid: DataFrame, name: str, keys: list[str], batch_id: int) -> None:
        rows = valid.withColumn("window_key", F.col("key") if keys else F.lit(None).cast("string"))
        before = states[name].of(rows, batch_id)
        seen = before.select("window_key", "seen")
        opened = before.where("n > 0").drop("seen")
        numbered = prefix.with_running(rows, keys and ["window_key"], "seq", [prefix.running_count("_rn")])
        numbered = with_seen(numbered, seen, bool(keys))
        idx = F.coalesce(F.col("seen"), F.lit(0)) + F.col("_rn") - 1
        rank = best_key("value", "seq", {"key": F.col("key"), "value": F.col("value"), "seq": F.col("seq")})
        partial = numbered.select("window_key", F.floor(idx / n).cast("bigint").alias("window_no"),
                                  F.lit(1).cast("bigint").alias("n"), rank.alias("best"))
        merged = partial.unionByName(opened).groupBy("window_key", "window_no").agg(
            F.sum("n").alias("n"), F.max("best").alias("best"))
        merged.persist()
        full = merged.filter(F.col("n") == n).select(
            F.lit(name).alias("branch"), "window_key", "window_no",
            F.col("best.key").alias("key"), F.col("best.value").alias("value"), F.col("best.seq").alias("seq"))
        store.emit(name, batch_id, full)
        store.emit(f"{name}_text", batch_id,
                   full.select(labelled(name, tuple_line("key", "value", "seq")).alias("value")), fmt="text")
        counts = seen.unionByName(rows.groupBy("window_key").agg(F.count(F.lit(1)).alias("seen")))
        counts = counts.groupBy(F.col("window_key").alias("_key")).agg(F.sum("seen").alias("seen"))
        still = merged.filter(F.col("n") < n)
        states[name].save(batch_id, counts.join(still, F.col("_key").eqNullSafe(F.col("window_key")), "left").select(
            F.col("_key").alias("window_key"), "seen", "window_no", "n", "best"))
        merged.unpersist()

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, last = fresh_rows(store, placed(batch), batch_id)
        parsed = parsed_lines(rows)
        parsed.persist()
        store.emit("rejects", batch_id, parsed.filter(F.col("reason").isNotNull()).select("seq", "line", "reason"))
        valid = parsed.filter(F.col("reason").isNull()).select("seq", "key", "value")
        branch(valid, "all", [], batch_id)
        branch(valid, "keyed", ["key"], batch_id)
        save_seen(store, batch_id, rows, last)
        parsed.unpersist()

    run_ordered(store, lines, checkpoint_path, process, once)
    cols = "branch string, window_key string, window_no bigint, key string, value int, seq bigint"
    return store.output("all", cols).unionByName(store.output("keyed", cols))


def kv_count_window_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "kv-count")
    return run_kv_count_window(spark, table_path(data_dir, "kv_lines"), out, ck)


def run_word_first_seen(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                        run_label: str = "run", seed: int = 29, files_per_trigger: int | None = None) -> DataFrame:
    """Every lower-case word occurrence with the weight drawn at the word's first occurrence.

    Carried between batches: the table of words seen so far with their first
    weight. The batch's occurrences join it on the word (a shuffle join, split
    by adaptive execution when a word is very frequent).
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    state = KeyedState(store, "first", "word string, weight double", ["word"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, last = fresh_rows(store, batch, batch_id)
        words = word_table(rows).withColumn("weight", uniform_weight(seed, "seq", "pos"))
        words.persist()
        known = state.of(words, batch_id)
        firsts = words.groupBy("word").agg(F.min(F.struct("seq", "pos", "weight")).alias("_f")).select(
            "word", F.col("_f.weight").alias("weight"))
        table = known.unionByName(firsts.join(known.select("word"), "word", "left_anti"))
        table.persist()
        out = words.drop("weight").join(table, "word").select("seq", "pos", "word", "weight")
        store.emit("rows", batch_id, out)
        store.emit("text", batch_id, out.select(labelled(run_label, tuple_line("seq", "pos", "word", "weight"))
                                                .alias("value")), fmt="text")
        state.save(batch_id, table)
        save_seen(store, batch_id, rows, last)
        table.unpersist()
        words.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.TEXT_LINES, files_per_trigger), checkpoint_path, process)
    return store.output("rows", "seq bigint, pos int, word string, weight double")


def word_first_seen_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "word-first-seen")
    return run_word_first_seen(spark, table_path(data_dir, "text_lines"), out, ck)


# --- stream and table bridge ------------------------------------------------

def run_table_bridge(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                     view: str = "word_records_view") -> None:
    """Register a stream of word records as a named table (fields chosen by name, plus a
    processing-time column ``pc``) and read it back as an append-only stream into a sink."""
    stream = replay(spark, input_path, schemas.WORD_RECORDS)
    stream.select("seq", "count", "frequency", "word", F.current_timestamp().alias("pc")) \
        .createOrReplaceTempView(view)
    appended = spark.table(view)
    run_to_end(appended.writeStream.outputMode("append").format("parquet")
               .option("checkpointLocation", checkpoint_path), output_path)


def word_record_table_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _fresh(spark, "table-bridge")
    run_table_bridge(spark, table_path(data_dir, "word_records"), out, ck)
    return spark.read.schema("seq bigint, count int, frequency int, word string, pc timestamp").parquet(out)

