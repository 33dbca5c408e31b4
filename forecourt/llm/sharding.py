"""Size-balanced sharding using a fixed set of virtual slots and a versioned slot-to-shard map.

Records are assigned to slots by text hash, so duplicate texts are colocated. Rebalancing updates the map, moving whole
slots and only as many as necessary. A duplicate group larger than a shard cannot be colocated without causing skew, so
by default it is split across as few slots as possible.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql import array_sql
from forecourt.llm.tables import write_to_staging
from forecourt.sources.files import glob
from forecourt.validation import InvalidArgument
from forecourt.workspace import scratch

NUM_SLOTS = 4096
# Up to this many shards, skip the shuffle and let each task write one file per shard. More would create tiny files.
UNSHUFFLED_SHARDS = 16
# Shards are balanced when their sizes differ by at most this fraction of the mean.
BALANCE_TOLERANCE = 0.005


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _array_literal(values: Sequence[int | str], element_type: str) -> Column:
    return F.expr(array_sql(map(str, values))).cast(f"array<{element_type}>")


def _nested_array_literal(arrays: Sequence[Sequence[int]]) -> Column:
    return _array_literal(
        [array_sql(map(str, values)) for values in arrays], "array<int>"
    )


def _id_hash() -> Column:
    return F.hash(F.col("doc_id").cast("long"))


@dataclass(frozen=True)
class ShardMap:
    """A versioned slot-to-shard map, where ``shard_of[slot]`` is the shard that owns the slot.

    ``spread_texts`` holds the hashes of skewed texts. Their duplicates are split by id hash at the matching ``cuts``.
    """

    version: int
    shards: int
    shard_of: Sequence[int]
    spread_texts: Sequence[int] = ()
    cuts: Sequence[Sequence[int]] = ()

    def slot(self, text_hash: Column) -> Column:
        split_index = F.size(
            F.filter(
                self._cuts_of(text_hash), lambda split_point: split_point < _id_hash()
            )
        )
        return (
            (F.pmod(text_hash, len(self.shard_of)) + split_index) % len(self.shard_of)
        ).cast("int")

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``virtual_slot``, ``shard`` and ``group_parts``, the number of splits in the row's duplicate group.

        Null texts form one group, identical rows share a slot, and an individual text is never split, however long.
        """
        text_hash = F.xxhash64("text")
        slot_columns = {
            "virtual_slot": self.slot(text_hash),
            "group_parts": F.size(self._cuts_of(text_hash)) + 1,
        }
        return docs.withColumns(slot_columns).withColumn(
            "shard", _array_literal(self.shard_of, "int")[F.col("virtual_slot")]
        )

    def _cuts_of(self, text_hash: Column) -> Column:
        position = F.array_position(
            _array_literal(self.spread_texts, "long"), text_hash
        ).cast("int")
        return _nested_array_literal([(), *self.cuts])[position]

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write ``docs`` to a new directory, partitioned by shard, and return a DataFrame that reads it back."""
        assigned_df = self.assign(docs)
        output_df = (
            assigned_df
            if self.shards <= UNSHUFFLED_SHARDS
            else assigned_df.hint("rebalance", "shard")
        )
        output_df.write.partitionBy("shard").parquet(path)
        return docs.sparkSession.read.schema(assigned_df.schema).parquet(path)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this version of the map under ``path``. Existing versions are never overwritten."""
        spark.range(0, 1, 1, 1).select(
            F.lit(self.version).alias("version"),
            F.lit(self.shards).alias("shards"),
            _array_literal(self.shard_of, "int").alias("shard_of"),
            _array_literal(self.spread_texts, "long").alias("spread_texts"),
            _nested_array_literal(self.cuts).alias("cuts"),
        ).write.parquet(f"{path}/v{self.version:08d}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> Self | None:
        """Load ``version`` from ``path``, defaulting to the latest committed version. Return None if not found."""
        success_files = glob(
            spark,
            f"{path}/v{'*' if version is None else format(version, '08d')}/_SUCCESS",
        )
        return (
            cls(
                *spark.read.parquet(success_files[-1].removesuffix("/_SUCCESS")).first()
            )
            if success_files
            else None
        )


def rebalance_slots(
    shard_of: Sequence[int], slot_sizes: Sequence[int], num_shards: int
) -> list[int]:
    """Assign slots that have no valid shard, largest first, then move slots from the most to the least loaded shards."""
    shard_of, loads = list(shard_of), [0] * num_shards
    for slot, shard in enumerate(shard_of):
        if 0 <= shard < num_shards:
            loads[shard] += slot_sizes[slot]
        elif not slot_sizes[slot]:
            shard_of[slot] = slot % num_shards
    load_heap = sorted(zip(loads, range(num_shards)))
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        if not 0 <= shard_of[slot] < num_shards:
            shard = shard_of[slot] = load_heap[0][1]
            loads[shard] += slot_sizes[slot]
            heapq.heapreplace(load_heap, (loads[shard], shard))

    slots_by_shard = [[] for _ in range(num_shards)]
    for size, slot in sorted(
        (size, slot) for slot, size in enumerate(slot_sizes) if size
    ):
        slots_by_shard[shard_of[slot]].append((size, slot))
    mean_load = sum(slot_sizes) / num_shards
    source_shards = set(range(num_shards))
    while source_shards:
        source = max(source_shards, key=loads.__getitem__)
        target = min(range(num_shards), key=loads.__getitem__)
        imbalance = loads[source] - loads[target]
        if imbalance <= BALANCE_TOLERANCE * mean_load:
            break
        # Pick the largest slot that takes neither shard past the mean, falling back to the smallest slot.
        index = max(
            bisect_left(
                slots_by_shard[source],
                (
                    min(loads[source] - mean_load, mean_load - loads[target]),
                    len(slot_sizes),
                ),
            )
            - 1,
            0,
        )
        if slots_by_shard[source][index][0] >= imbalance:
            source_shards.remove(source)
            continue
        size, slot = slots_by_shard[source].pop(index)
        insort(slots_by_shard[target], (size, slot))
        shard_of[slot], loads[source], loads[target] = (
            target,
            loads[source] - size,
            loads[target] + size,
        )
    return shard_of


def _split_skewed_groups(sizes_df: DataFrame, num_shards: int) -> dict[int, list[int]]:
    """Return split points, by text hash, that divide each oversized group into the fewest equal parts that fit a shard."""
    total_size = sizes_df.agg(F.sum("size")).first()[0] or 1
    num_parts = F.expr(
        f"least(ceil(sum(size) * {num_shards / total_size}D), count(*)) AS parts"
    )
    skewed_groups = (
        sizes_df.groupBy("hash").agg(num_parts).filter("parts > 1").collect()
    )
    split_points = [
        F.percentile_approx(
            F.when(F.col("hash") == text_hash, _id_hash()),
            [i / part_count for i in range(1, part_count)],
        )
        for text_hash, part_count in skewed_groups
    ]
    return (
        dict(
            sorted(
                zip(
                    (row.hash for row in skewed_groups),
                    sizes_df.agg(*split_points).first(),
                )
            )
        )
        if skewed_groups
        else {}
    )


def balance(
    docs: DataFrame,
    path: str,
    num_shards: int,
    slots: int = NUM_SLOTS,
    part_groups: bool = True,
) -> ShardMap:
    """Balance ``docs`` across ``num_shards`` shards, then save and return the next version of the map at ``path``.

    The first version fixes the number of ``slots``. Each version recomputes which duplicate groups to split, always
    fewer than the number of shards. If ``part_groups`` is false, none are split and their shards end up oversized. Ties
    between slots or shards go to the lowest index. For an empty table, slots are assigned round-robin.
    """
    spark = docs.sparkSession
    current_map = ShardMap.load(spark, path) or ShardMap(0, 0, [-1] * slots)
    if not 0 < num_shards <= len(current_map.shard_of):
        raise InvalidArgument(
            f"there must be from 1 to {len(current_map.shard_of)} shards"
        )

    with scratch(spark):
        sizes_df = write_to_staging(
            docs.select(
                "doc_id", F.xxhash64("text").alias("hash"), record_size().alias("size")
            ),
            "sizes",
        )
        split_points = _split_skewed_groups(sizes_df, num_shards) if part_groups else {}
        current_map = replace(
            current_map,
            spread_texts=list(split_points),
            cuts=list(split_points.values()),
        )
        size_by_slot = dict(
            sizes_df.groupBy(current_map.slot(F.col("hash")).alias("slot"))
            .sum("size")
            .collect()
        )

    slot_sizes = [
        size_by_slot.get(slot, 0) for slot in range(len(current_map.shard_of))
    ]
    shard_of = rebalance_slots(current_map.shard_of, slot_sizes, num_shards)
    new_map = replace(
        current_map,
        version=current_map.version + 1,
        shards=num_shards,
        shard_of=shard_of,
    )
    new_map.save(spark, path)
    return new_map
