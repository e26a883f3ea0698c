"""Per-key processors for ``transformWithStateInPandas``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# A rise must not drop again within this much event time.
ALERT_HORIZON_MS = 10_000
ALERT_ROW = "id string, armed_seq bigint, deadline_ms bigint"
TREND_ROW = ("seq bigint, id string, temperature bigint, previous_temperature bigint, trend string, readings bigint, "
             "avg_temperature bigint, best_seq bigint, best_temperature bigint")
TREND_COLUMNS = [column.split()[0] for column in TREND_ROW.split(",")] + ["late"]
# Rows that a processor works out and hands on at once.
SLICE_ROWS = 50_000


class RisingTemperatureProcessor(StatefulProcessor):
    """Alert when a sensor's temperature rises and doesn't drop within 10 s of event time.

    A rise sets a timer 10 s after its own event time. A drop before that
    cancels it. The alert goes out with the sensor's first reading at or past
    the deadline or, if the sensor stays silent, when the timer expires.
    Until the next drop, further rises raise no new alert.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last_temperature", "t bigint")
        self.alert = handle.getValueState("alert", "deadline bigint, seq bigint, sent boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        prev = self.last.get()[0] if self.last.exists() else None
        before = alert = tuple(self.alert.get()) if self.alert.exists() else None
        due = []
        for seq, temp, at in batch[["seq", "temperature", "event_time"]].astype("int64").itertuples(index=False, name=None):
            if alert and not alert[2] and at >= alert[0]:
                due.append((key[0], alert[1], alert[0]))
                alert = (alert[0], alert[1], True)
            if prev is not None and temp < prev:
                alert = None
            elif prev is not None and temp > prev and alert is None:
                alert = (at + ALERT_HORIZON_MS, seq, False)
            prev = temp
        self.last.update((prev,))
        if alert != before:
            if before and not before[2]:
                self.handle.deleteTimer(before[0])
            if alert:
                self.alert.update(alert)
                if not alert[2]:
                    self.handle.registerTimer(alert[0])
            else:
                self.alert.clear()
        if due:
            yield pd.DataFrame(due, columns=["id", "armed_seq", "deadline_ms"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.alert.exists():
            deadline, seq, sent = self.alert.get()
            if not sent and deadline == expiredTimerInfo.getExpiryTimeInMs():
                self.alert.update((deadline, seq, True))
                yield pd.DataFrame({"id": [key[0]], "armed_seq": [seq], "deadline_ms": [deadline]})

    def close(self) -> None:
        pass


class TrendProcessor(StatefulProcessor):
    """For every reading of a sensor: its trend, and the average and hottest reading so far.

    Each reading comes once. One that comes behind a later one of an earlier
    batch has missed its place: it is marked ``late`` and changes nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.so_far = handle.getValueState(
            "so_far", "seq bigint, temperature bigint, readings bigint, total bigint, best_seq bigint, best bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # A key's rows come in any order, so two numbers of each are held until the last one is here.
        batch = np.concatenate([part[["seq", "temperature"]].to_numpy(np.int64) for part in rows])
        batch = batch[batch[:, 0].argsort()]
        known = tuple(self.so_far.get()) if self.so_far.exists() else None
        late = int(np.searchsorted(batch[:, 0], known[0], "right")) if known else 0
        for at in range(0, late, SLICE_ROWS):
            missed = pd.DataFrame(batch[at:min(at + SLICE_ROWS, late)], columns=["seq", "temperature"])
            missed = missed.assign(id=key[0], late=True).reindex(columns=TREND_COLUMNS).astype(object)
            yield missed.where(missed.notna(), None)
        for at in range(late, len(batch), SLICE_ROWS):
            told, known = self._trends(key[0], *batch[at:at + SLICE_ROWS].T, known)
            yield told
        if late < len(batch):
            self.so_far.update(known)

    @staticmethod
    def _trends(name: str | None, seq: np.ndarray, temp: np.ndarray, known: tuple | None) -> tuple[pd.DataFrame, tuple]:
        """The rows of readings in order, given what was known before them, and what is known then."""
        _, last, count, total, best_seq, best = known or (None, temp[0], 0, 0, seq[0], temp[0])
        previous = np.concatenate([[last], temp[:-1]])
        trend = np.select([temp > previous, temp < previous], ["rise", "drop"], "equal").astype(object)
        missing = np.zeros(len(temp), bool)
        if not known:
            trend[0], missing[0] = "first", True
        counts, totals = count + np.arange(1, len(temp) + 1), total + np.cumsum(temp)
        hottest = np.maximum.accumulate(np.concatenate([[best], temp]))
        found_at = np.maximum.accumulate(np.where(hottest[1:] > hottest[:-1], np.arange(len(temp)), -1))
        best_seqs = np.where(found_at < 0, best_seq, seq[found_at])
        return pd.DataFrame({
            "seq": seq, "id": pd.Series([name] * len(seq), dtype=object), "temperature": temp,
            "previous_temperature": pd.Series(pd.arrays.IntegerArray(previous, missing)), "trend": trend, "readings": counts,
            "avg_temperature": np.sign(totals) * (np.abs(totals) // counts), "best_seq": best_seqs,
            "best_temperature": hottest[1:], "late": False}), tuple(
                int(v) for v in (seq[-1], temp[-1], counts[-1], totals[-1], best_seqs[-1], hottest[-1]))

    def close(self) -> None:
        pass
