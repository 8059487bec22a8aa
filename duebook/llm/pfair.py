"""Proportionate-fair (Pfair) block scheduling, computed in parallel over segments of the schedule.

For a source with share w of the stream, block k is released at slot floor(k / w) and is due before slot
ceil((k + 1) / w). Each slot is assigned the released block with the earliest deadline. After any t slots, the source's
block count differs from w * t by less than one (Baruah et al., "Proportionate Progress", 1996).

A segment depends on earlier segments only through the blocks still pending at its start. The backlog size follows from
the release times alone, and whenever it shrinks, the blocks with the latest deadlines remain. A first pass therefore
reports the blocks that may carry over from each segment, with the minimum backlog after each. Chaining these reports,
like the offsets of a prefix sum, lets a second pass fill every segment exactly as a sequential run would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush, heapreplace
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Cap on total reported blocks. A segment reports at most one per source, so many sources force fewer, longer segments.
MAX_REPORTED = 1 << 20
SLOTS_PER_BATCH = 1 << 16

# (deadline, source, block index within the source). Scheduled in ascending order, so ties go to the earlier source.
Block = tuple[int, int, int]

# Sources whose blocks may carry over from a segment, in release order, and the minimum backlog before and after each.
Report = tuple[list[int], list[int]]


class PfairSchedule:
    """Block schedule for sources with arbitrarily large positive integer weights. A segment is a range of slots."""

    def __init__(self, weights: Sequence[int]):
        self._weights = list(weights)
        self._total = sum(weights)

    def deadline(self, source: int, block_index: int) -> int:
        return -(-(block_index + 1) * self._total // self._weights[source])

    def fill(
        self, segment: range, pending_sources: Iterable[int] = ()
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (slot, source, block index) for each slot, given the sources with a block pending at the start."""
        pending = sorted(
            self._latest(source, segment.start) for source in pending_sources
        )
        for slot, released in zip(segment, self._releases(segment), strict=True):
            for block in released:
                heappush(pending, block)
            yield slot, *heappop(pending)[1:]

    def report(self, segment: range) -> Report:
        backlog = (
            sum(
                self._released(source, segment.start)
                for source in range(len(self._weights))
            )
            - segment.start
        )
        sources, min_backlogs = [], [backlog]
        for released in self._releases(segment):
            backlog += len(released) - 1
            for deadline, source, _ in released:
                if deadline > segment.stop:
                    sources.append(source)
                    min_backlogs.append(backlog)
            min_backlogs[-1] = min(min_backlogs[-1], backlog)
        return sources, min_backlogs

    def chain(
        self, segments: Iterable[range], reports: Iterable[Report]
    ) -> Iterator[list[int]]:
        """Yield the sources with a block pending at each segment's start. Segments must be consecutive from slot 0."""
        pending: list[Block] = []
        for segment, (sources, min_backlogs) in zip(segments, reports, strict=True):
            yield [source for _, source, _ in pending]
            for source, min_backlog in zip([None, *sources], min_backlogs, strict=True):
                if source is not None:
                    heappush(pending, self._latest(source, segment.stop))
                while len(pending) > min_backlog:
                    heappop(pending)

    def _released(self, source: int, slot: int) -> int:
        """Return the number of blocks that `source` releases before `slot`."""
        return -(-slot * self._weights[source] // self._total)

    def _latest(self, source: int, slot: int) -> Block:
        block_index = self._released(source, slot) - 1
        return self.deadline(source, block_index), source, block_index

    def _releases(self, segment: range) -> Iterator[list[Block]]:
        """Yield the blocks released at each slot of the segment."""

        def make_release(source: int, block_index: int) -> tuple[int, int, int]:
            return (
                block_index * self._total // self._weights[source],
                source,
                block_index,
            )

        upcoming = [
            make_release(source, self._released(source, segment.start))
            for source in range(len(self._weights))
        ]
        heapify(upcoming)
        for slot in segment:
            released = []
            while upcoming[0][0] == slot:
                _, source, block_index = upcoming[0]
                released.append(
                    (self.deadline(source, block_index), source, block_index)
                )
                heapreplace(upcoming, make_release(source, block_index + 1))
            yield released


def build_fair_schedule(
    spark: SparkSession, weights: Sequence[int], num_slots: int, tasks: int
) -> DataFrame:
    """Return one row per `slot` below `num_slots`, with its source `index` and its `block` index within that source.

    The work is split into at most `tasks` segments. The result does not depend on the number of segments.
    """
    tasks = max(min(tasks, MAX_REPORTED // max(len(weights), 1)), 1)
    segment_size = max(-(-num_slots // tasks), 1)
    segments = [
        range(start, min(start + segment_size, num_slots))
        for start in range(0, num_slots, segment_size)
    ]
    schedule = PfairSchedule(weights)
    segment_ids = spark.range(0, len(segments), numPartitions=max(len(segments), 1))

    def build_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id in _iter_first_column(batches):
            sources, min_backlogs = (
                pa.array([part], pa.list_(pa.int64()))
                for part in schedule.report(segments[segment_id])
            )
            yield pa.record_batch(
                {"number": [segment_id], "sources": sources, "lows": min_backlogs}
            )

    reports = sorted(
        segment_ids.mapInArrow(
            build_reports, "number long, sources array<long>, lows array<long>"
        ).collect()
    )
    pending_sources = spark.sparkContext.broadcast(
        list(schedule.chain(segments, (row[1:] for row in reports)))
    )

    def fill_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id in _iter_first_column(batches):
            slots = schedule.fill(
                segments[segment_id], pending_sources.value[segment_id]
            )
            while batch := list(islice(slots, SLOTS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*batch, strict=True))),
                    ["slot", "index", "block"],
                )

    return segment_ids.mapInArrow(fill_segments, "slot long, index long, block long")


def _iter_first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    for batch in batches:
        yield from batch.column(0).to_pylist()
