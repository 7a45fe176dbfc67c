"""The deduplication store compacts into few segments without losing any delivered id."""

from tenantframe.sources.snapshot import BatchId
from tenantframe.streaming.runner import DeduplicationStore
from tests.support import at, collect_sorted

SECONDS_PER_DAY = 86_400


def test_compaction_keeps_all_ids_and_allows_replay_of_latest_batch(frame, table):
    def build_batch(count):
        return frame(
            "id bigint, received_at timestamp_ntz",
            *((n, at(n % 2 * SECONDS_PER_DAY)) for n in range(count)),
        )

    store = DeduplicationStore(table, "id", fan_in=2)
    delivered_count = 0
    for batch_number, count in enumerate([2, 4, 4, 6, 8, 10, 12, 14]):
        batch_id = BatchId("stream", batch_number)
        new_ids = [(n,) for n in range(delivered_count, count)]
        store.record(store.unseen(build_batch(count), batch_id), batch_id)
        assert (
            collect_sorted(store.unseen(build_batch(count), batch_id), "id") == new_ids
        )
        delivered_count = count

    assert len(table.snapshot().segments) == 2
    assert collect_sorted(table.read(), "id") == [(n,) for n in range(14)]
