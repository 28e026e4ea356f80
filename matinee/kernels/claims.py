"""Uniqueness conflict resolution for a bounded batch of interdependent account requests."""

import heapq
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow as pa


def decide_in_order(writes: pa.Table) -> pa.Table:
    """Decide, in ``seq`` order, whether each request with pending (``open``) writes is ``granted``.

    The other writes record values that their owners are known to hold at that ``seq``. Every value
    is released at ``next_sure_write``, unless a granted request overwrites it earlier.
    """
    current_values = {}
    owner_counts = Counter()
    expiry_heap = []

    def set_value(owner: str, field: str, value: str | None) -> None:
        owner_counts[field, current_values.get((owner, field))] -= 1
        owner_counts[field, value] += 1
        current_values[owner, field] = value

    def apply_writes(accepted_writes: list[dict]) -> None:
        for write in accepted_writes:
            set_value(write["owner"], write["field"], write["value"])
            heapq.heappush(
                expiry_heap, (write["next_sure_write"], write["owner"], write["field"])
            )

    def has_conflict(write: dict) -> bool:
        already_owned = (
            current_values.get((write["owner"], write["field"])) == write["value"]
        )
        return (
            write["is_claim"]
            and owner_counts[write["field"], write["value"]] > already_owned
        )

    granted = {}
    for seq, group in groupby(writes.sort_by("seq").to_pylist(), itemgetter("seq")):
        while expiry_heap and expiry_heap[0][0] < seq:
            set_value(*heapq.heappop(expiry_heap)[1:], None)
        seq_writes = list(group)
        apply_writes([write for write in seq_writes if not write["open"]])
        if pending_writes := [write for write in seq_writes if write["open"]]:
            granted[seq] = not any(map(has_conflict, pending_writes))
            if granted[seq]:
                apply_writes(pending_writes)
    schema = pa.schema({"seq": pa.int64(), "granted": pa.bool_()})
    return pa.table([list(granted), list(granted.values())], schema=schema)
