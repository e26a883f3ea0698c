"""Processors that read one key's rows of a batch: memory, and results that don't depend on where they pause."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tidemark.streaming import folds, processors


class Value:
    """State of one key, kept in memory."""

    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Handle:
    def getValueState(self, name, schema):
        return Value()


def parts(rows, size=10_000):
    """Made-up readings of one sensor, newest first."""
    for at in range(rows, 0, -size):
        seq = np.arange(at - 1, max(at - size, 0) - 1, -1)
        yield pd.DataFrame({"seq": seq, "id": "a", "temperature": seq * 7919 % 23, "readings": 1, "smoothed": (seq * 7919 % 23).astype(float)})


def processor(kind):
    made = (processors.TrendProcessor() if kind == "trend" else folds.FoldProcessor(folds.smooth, "seq", folds.SMOOTHED))
    made.init(Handle())
    return made


@pytest.mark.parametrize("kind, bytes_a_row", [("trend", 80), ("fold", 140)])
def test_memory_for_a_frequent_key_is_a_few_numbers_a_row(kind, bytes_a_row):
    rows, used = 100_000, []
    for n in (rows, 2 * rows):
        tracemalloc.start()
        assert sum(map(len, processor(kind).handleInputRows(("a",), parts(n), None))) == n
        used.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert (used[1] - used[0]) / rows < bytes_a_row


@pytest.mark.parametrize("kind, module", [("trend", processors), ("fold", folds)])
def test_rows_are_the_same_wherever_a_processor_pauses(monkeypatch, kind, module):
    whole = pd.concat(processor(kind).handleInputRows(("a",), parts(500), None), ignore_index=True)
    monkeypatch.setattr(module, "SLICE_ROWS", 7)
    sliced = pd.concat(processor(kind).handleInputRows(("a",), parts(500, 90), None), ignore_index=True)
    assert whole.astype(str).equals(sliced.astype(str))
