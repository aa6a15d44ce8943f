"""A key's writes in order, kept in streaming state so that a late write costs little.

The writes lie in runs of bounded length, each covering a range of ``seq``. A write that
comes last, as most do, touches the last run only; a late one touches the run it belongs to,
however long the key's history is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

FEED_ROWS = "key string, seq long, change string, value string, previous_value string, revision long"
_LOWEST = -(2**63)


class OrderedWrites:
    """Writes by ``seq`` in runs of up to ``most`` of them.

    ``bounds`` holds the lowest seq that each run may hold, and is empty before the first write.
    ``runs`` maps ``owner`` and a bound to the run's seqs and values and is read and written one
    run at a time.
    """

    def __init__(self, bounds: list[int], runs, most: int = 256, owner: tuple = ()) -> None:
        self.bounds = bounds or [_LOWEST]
        self._loaded = {} if bounds else {_LOWEST: ([], [])}
        self._stored, self._changed, self._most, self._owner = runs, set(), most, owner

    def _run(self, i: int) -> tuple[list[int], list[str | None]]:
        bound = self.bounds[i]
        if bound not in self._loaded:
            self._loaded[bound] = tuple(map(list, self._stored.getValue((*self._owner, bound))))
        return self._loaded[bound]

    def insert(self, seq: int, value: str | None) -> bool:
        """Add a write; false if its seq is there already."""
        i = bisect_right(self.bounds, seq) - 1
        seqs, values = self._run(i)
        at = bisect_left(seqs, seq)
        if at < len(seqs) and seqs[at] == seq:
            return False
        seqs.insert(at, seq)
        values.insert(at, value)
        self._changed.add(self.bounds[i])
        if len(seqs) > self._most:
            half = len(seqs) // 2
            self.bounds.insert(i + 1, seqs[half])
            self._loaded[seqs[half]] = seqs[half:], values[half:]
            self._changed.add(seqs[half])
            del seqs[half:], values[half:]
        return True

    def around(self, seq: int) -> tuple[str | None, str | None, int | None]:
        """The value before the write ``seq``, its own, and the seq of the write after it."""
        i = bisect_right(self.bounds, seq) - 1
        seqs, values = self._run(i)
        at = bisect_left(seqs, seq)
        before, after = None, None
        if at > 0:
            before = values[at - 1]
        elif i > 0:
            before = next(iter(self._run(i - 1)[1][-1:]), None)
        if at + 1 < len(seqs):
            after = seqs[at + 1]
        elif i + 1 < len(self.bounds):
            after = self._run(i + 1)[0][0]
        return before, values[at], after

    def save(self) -> None:
        for bound in self._changed:
            self._stored.updateValue((*self._owner, bound), self._loaded[bound])
        self._changed = set()


def change_of(previous: str | None, value: str | None) -> str | None:
    """What a write does to a key that held ``previous``; null stands for no value."""
    if value is None:
        return None if previous is None else "delete"
    return "add" if previous is None else "update"


class FeedCorrector(StatefulProcessor):
    """Labels each key's writes as they arrive, and labels the following write anew if one
    arrives late.

    Every emitted row replaces earlier rows of the same write with a smaller ``revision``; a
    null ``change`` withdraws them. The stream is grouped by sets of keys: most keys have few
    writes in a batch, and a data frame for each of them costs far more than the writes do.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._revision = handle.getValueState("revision", "revision long")
        self._bounds = handle.getMapState("bounds", "key string", "bounds array<long>")
        self._runs = handle.getMapState("runs", "key string, bound long", "seqs array<long>, vals array<string>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        revision, = self._revision.get() or (0,)
        for batch in rows:
            revision += 1
            values = batch["value"].astype(object).where(batch["value"].notna(), None)
            arrived = defaultdict(list)
            for name, seq, value in zip(batch["key"], batch["seq"].tolist(), values, strict=True):
                arrived[name].append((seq, value))
            out = [(name, *row, revision) for name, writes in arrived.items() for row in self._label(name, writes)]
            yield pd.DataFrame(out, columns=["key", "seq", "change", "value", "previous_value", "revision"])
        self._revision.update((revision,))

    def _label(self, name: str, arrived: list[tuple[int, str | None]]) -> Iterator[tuple]:
        """Add writes of one key to the state; the labels that are new or changed."""
        known, = self._bounds.getValue((name,)) or ([],)
        writes = OrderedWrites(list(known), self._runs, owner=(name,))
        new = {seq for seq, value in arrived if writes.insert(seq, value)}
        for seq in sorted(new):
            previous, value, after = writes.around(seq)
            if change := change_of(previous, value):
                yield seq, change, value, previous
            if after is not None and after not in new:
                _, later, _ = writes.around(after)
                yield after, change_of(value, later), later, value
        writes.save()
        if writes.bounds != known:
            self._bounds.updateValue((name,), (writes.bounds,))

    def close(self) -> None:
        pass
