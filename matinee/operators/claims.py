"""Enforce username and email uniqueness as if account requests were executed serially.

A request may succeed only because an earlier one released a value, so outcomes are interdependent.
Most can still be resolved in bulk. Each request is split into *writes* of a username or an email; a
write that requires its value to be unused is a *claim*. A request is *pending* (the ``open`` column)
until it is resolved. Each iteration

- rejects requests that claim a value another owner definitely holds at that point;
- accepts requests whose values no other owner can hold at that point;
- resolves the rest serially within independent conflict sets, linked by shared owners and values.
  Sets are processed in parallel. If a set is too large for one task, only its earliest requests
  are resolved in that iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from matinee.execution import materialize
from matinee.kernels.claims import decide_in_order
from matinee.operators import edits, forms
from matinee.operators.blocks import compute_block_count, hash_block_id
from matinee.operators.components import connected_components
from matinee.operators.joins import join_summary
from matinee.operators.ordering import SLICE_ID, with_running_min_max, slice_by_range
from matinee.operators.uniqueness import LOGIN_FIELDS
from matinee.tables import USERS

MAX_SERIAL_WRITES = 200_000
# Fewer writes than this do not justify the overhead of a separate task.
MAX_TASK_WRITES = 500

_BEGINNING, _NEVER = -(2**63), 2**63 - 1
_VALUE_KEY = ["field", "value"]


def vet_one_at_a_time(
    requests: DataFrame, users: DataFrame, max_serial_writes: int = MAX_SERIAL_WRITES
) -> DataFrame:
    """Validate account creates, updates and deletes against the account state at each ``seq``.

    A create is rejected as ``taken`` if any account has its username or email, and an update if
    another account has its username. Each task serially processes about ``max_serial_writes``
    writes, or one slice.
    """
    validated = materialize(edits.vet_requests(requests, users, USERS))
    writes = slice_by_range(
        _build_write_log(validated, users), ["seq", "owner", "field"]
    )
    rejected_dfs = [validated.select("seq").limit(0)]
    while pending_slices := _collect_pending_slices(writes):
        cutoff_seq = _find_cutoff_seq(pending_slices, max_serial_writes)
        num_pending = sum(pending_slice.size for pending_slice in pending_slices)
        num_blocks = compute_block_count(
            users.sparkSession, num_pending, (MAX_TASK_WRITES, max_serial_writes)
        )
        decisions = materialize(
            _resolve_pending_requests(writes, cutoff_seq, max_serial_writes, num_blocks)
        )
        rejected_dfs.append(decisions.filter(~col("granted")).select("seq"))
        if cutoff_seq == pending_slices[-1].last_seq:
            break
        writes = materialize(_apply_decisions(writes, decisions))

    rejected = reduce(DataFrame.union, rejected_dfs).withColumn("refused", lit(True))
    flagged = validated.join(rejected, "seq", "left")
    return edits.reject_where(flagged, col("refused"), edits.TAKEN).drop("refused")


def _build_write_log(validated: DataFrame, users: DataFrame) -> DataFrame:
    """Return the requested writes, preceded by writes for claimed values that accounts already hold."""
    requested = materialize(_requested_writes(validated))
    claims = requested.filter("is_claim")
    existing = (
        users.unpivot("id", list(LOGIN_FIELDS), *_VALUE_KEY)
        .join(claims.select(_VALUE_KEY).distinct(), _VALUE_KEY, "left_semi")
        .select(
            lit(_BEGINNING).alias("seq"),
            col("id").cast("string").alias("owner"),
            *_VALUE_KEY,
            lit(False).alias("is_claim"),
        )
    )
    writes = requested.unionByName(existing)
    shared_values = (
        writes.groupBy(_VALUE_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            (F.min("owner") != F.max("owner")).alias("shared"),
        )
        .filter("shared")
    )
    potential_conflicts = join_summary(claims, shared_values, _VALUE_KEY).filter(
        col("seq") > col("first_seq")
    )
    pending_requests = potential_conflicts.select(
        "seq", lit(True).alias("open")
    ).distinct()
    return join_summary(writes, pending_requests, "seq", "left").fillna({"open": False})


def _requested_writes(validated: DataFrame) -> DataFrame:
    is_create = edits.has_status(edits.INSERTED)
    is_delete = edits.has_status(edits.DELETED)

    def build_write_struct(field: str) -> Column:
        value = when(~is_delete, forms.raw_value(field))
        is_claim = value.isNotNull() & (is_create | lit(field in USERS.unique))
        return struct(
            when(is_delete | forms.has_field(field), field).alias("field"),
            value.alias("value"),
            is_claim.alias("is_claim"),
        )

    placeholder_id = concat(lit("new "), col("seq").cast("string"))
    writes = validated.filter(
        edits.has_status(edits.INSERTED, edits.UPDATED, edits.DELETED)
    ).select(
        "seq",
        when(is_create, placeholder_id)
        .otherwise(col("id").cast("string"))
        .alias("owner"),
        inline(array(*map(build_write_struct, LOGIN_FIELDS))),
    )
    return writes.filter(col("field").isNotNull())


def _collect_pending_slices(writes: DataFrame) -> list[Row]:
    """Collect the count and last ``seq`` of pending writes for each slice that has any, in order."""
    grouped = writes.filter("open").groupBy(SLICE_ID)
    return sorted(
        grouped.agg(count("*").alias("size"), F.max("seq").alias("last_seq")).collect()
    )


def _find_cutoff_seq(pending_slices: list[Row], write_budget: int) -> int:
    """Return the last ``seq`` of the slices that fit ``write_budget``, always including the first."""
    cutoff_seq = pending_slices[0].last_seq
    for pending_slice in pending_slices:
        write_budget -= pending_slice.size
        if write_budget >= 0:
            cutoff_seq = pending_slice.last_seq
    return cutoff_seq


def _resolve_pending_requests(
    writes: DataFrame, cutoff_seq: int, max_serial_writes: int, num_blocks: int
) -> DataFrame:
    """Return ``seq`` and ``granted`` for the requests that can be resolved in this iteration.

    These are unambiguous, in a small conflict set, or at or before ``cutoff_seq``.
    """
    seq, is_pending = col("seq"), col("open")
    interval_ends = {"next_write": seq, "next_sure_write": when(~is_pending, seq)}
    intervals = materialize(
        with_running_min_max(
            writes, ["owner", "field"], "seq", least=interval_ends, backwards=True
        ).withColumns({name: coalesce(name, lit(_NEVER)) for name in interval_ends})
    )
    bulk_decisions = materialize(_resolve_unambiguous_requests(intervals))
    bulk_rejections = bulk_decisions.filter(~col("granted"))

    # A committed write becomes relevant once a pending request may overwrite its value.
    overwritable = intervals.filter(
        ~is_pending & (col("next_write") < col("next_sure_write"))
    )
    dependent_writes = materialize(
        intervals.filter(is_pending)
        .join(bulk_rejections, "seq", "left_anti")
        .unionByName(overwritable.withColumn("seq", col("next_write")))
    )
    serial_decisions = (
        with_conflict_sets(dependent_writes)
        .filter((col("set_size") <= max_serial_writes) | (seq <= cutoff_seq))
        .withColumn("block", hash_block_id("set", num_blocks))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(decide_in_order, "seq bigint, granted boolean")
    )
    return serial_decisions.unionByName(bulk_decisions).distinct()


def with_conflict_sets(writes: DataFrame) -> DataFrame:
    """Add ``set`` and ``set_size``, grouping writes that are connected by shared owners or values."""
    nodes = writes.withColumn("node", xxhash64("owner"))
    node_values = nodes.select("node", *_VALUE_KEY).dropna()
    min_nodes = node_values.groupBy(_VALUE_KEY).agg(F.min("node").alias("root"))
    roots = connected_components(
        join_summary(node_values, min_nodes, _VALUE_KEY).filter("node > root")
    )
    labelled = nodes.join(roots, "node", "left").withColumn(
        "set", coalesce("root", "node")
    )
    set_sizes = labelled.groupBy("set").agg(count("*").alias("set_size"))
    return join_summary(labelled, set_sizes, "set").select(
        *writes.columns, "set", "set_size"
    )


def _resolve_unambiguous_requests(intervals: DataFrame) -> DataFrame:
    """Resolve the pending requests whose outcome does not depend on other pending requests."""
    seq = col("seq")
    owner = col("owner")
    is_pending = col("open")
    ownership = with_running_min_max(
        intervals.filter(col("value").isNotNull()),
        _VALUE_KEY,
        "seq",
        least={"low_owner": owner},
        greatest={
            "high_owner": owner,
            "held_until": when(~is_pending, col("next_write")),
            "maybe_held_until": col("next_sure_write"),
        },
    )
    has_other_owners = (col("low_owner") != owner) | (col("high_owner") != owner)
    has_conflict = col("is_claim") & (col("held_until") > seq)
    may_conflict = col("is_claim") & (col("maybe_held_until") > seq) & has_other_owners
    granted = when(count_if(has_conflict) > 0, False).when(
        count_if(may_conflict) == 0, True
    )
    return (
        ownership.filter(is_pending)
        .groupBy("seq")
        .agg(granted.alias("granted"))
        .dropna()
    )


def _apply_decisions(writes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the writes of rejected requests and mark those of accepted requests as committed."""
    is_unresolved = col("granted").isNull()
    return (
        writes.join(decisions, "seq", "left")
        .filter(is_unresolved | col("granted"))
        .withColumn("open", col("open") & is_unresolved)
        .drop("granted")
    )
