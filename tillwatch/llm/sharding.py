"""Size-balanced sharding using a fixed number of virtual slots.

Each record is permanently hashed to one of a few thousand slots. A small, versioned map assigns
slots to shards, so rebalancing or adding a shard updates the map and moves only reassigned slots.

Records with identical text form a group and share a slot, so each shard can be deduplicated
independently. A group too large for one shard is distributed across all slots by record id.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tillwatch.filesystem import Folder, UniqueFolder
from tillwatch.llm.tables import read_table
from tillwatch.operators.ordered import OrderedGroups, row_number
from tillwatch.scratch import materialize, scratch_path

_RECORD_OVERHEAD_BYTES = 16


def record_size(text: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus a fixed per-record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + _RECORD_OVERHEAD_BYTES


@dataclass(frozen=True)
class Records:
    """Column expressions for a record's group hash, id hash and size."""

    group: Column
    identity: Column
    size: Column

    @classmethod
    def of(cls, id_column: str = "doc_id", text: str = "text") -> "Records":
        return cls(xxhash64(text), xxhash64(id_column), record_size(text))


def _rebalance_slots(
    owners: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Place unassigned slots on the least-loaded shards, largest first, then even out the load."""
    owners = owners.copy()
    is_assigned = (owners >= 0) & (owners < shards)
    loads = np.bincount(owners[is_assigned], sizes[is_assigned], shards)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -sizes[slot]):
        owners[slot] = loads.argmin() if sizes[slot] else slot % shards
        loads[owners[slot]] += sizes[slot]
    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        # Score each slot by how much moving it to that shard reduces the sum of squared loads.
        gains = sizes * (loads[owners] - loads[least_loaded] - sizes).astype(float)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[owners[slot]] -= sizes[slot]
        loads[least_loaded] += sizes[slot]
        owners[slot] = least_loaded
    return owners


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    owners: Sequence[int]
    """The shard that owns each slot."""
    sizes: Sequence[int]
    """The size of each slot in bytes when this version was created."""
    spread_groups: Sequence[int]
    """Groups too large for one shard in the initial plan; always fewer than the shard count."""

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        shards: int,
        slots: int = 4096,
        records: Records | None = None,
    ) -> "SlotMap":
        """Build the initial map for a table. If it is empty, slots are assigned round-robin."""
        records = records or Records.of()
        group_sizes = materialize(
            df.groupBy(records.group.alias("group")).agg(
                F.sum(records.size).alias("size")
            )
        )
        total_size = group_sizes.agg(F.sum("size")).first()[0] or 0
        oversized = group_sizes.filter(col("size") * shards > total_size).collect()
        unassigned = cls(
            0, shards, [-1] * slots, [], sorted(row.group for row in oversized)
        )
        return unassigned.rebalance(df, records=records)

    def rebalance(
        self,
        df: DataFrame,
        shards: int | None = None,
        tolerance: float = 0.01,
        records: Records | None = None,
    ) -> "SlotMap":
        """Return the next version for the current data, optionally with a new shard count.

        Slots move until the shards are within ``tolerance`` of each other or no move would help.
        """
        records = records or Records.of()
        shards = self.shards if shards is None else shards
        if not 0 < shards <= len(self.owners):
            raise ValueError(f"{len(self.owners)} slots cannot make {shards} shards")
        sizes = np.zeros(len(self.owners), np.int64)
        for slot, size in (
            df.groupBy(self._slot(records)).agg(F.sum(records.size)).collect()
        ):
            sizes[slot] = size
        owners = _rebalance_slots(
            np.array(self.owners), sizes, shards, tolerance
        ).tolist()
        return replace(
            self,
            version=self.version + 1,
            shards=shards,
            owners=owners,
            sizes=sizes.tolist(),
        )

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the reassigned slots, whose records must be copied to another shard."""
        return [
            slot
            for slot, owner in enumerate(self.owners)
            if owner != previous.owners[slot]
        ]

    def assign(self, df: DataFrame, records: Records | None = None) -> DataFrame:
        """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle.

        Every row is assigned, even if it contains nulls; null texts form a single group. Rows with
        the same id and text always share a slot.
        """
        owners = expr(f"ARRAY({','.join(map(str, self.owners))})")
        with_slot = df.withColumn("virtual_slot", self._slot(records or Records.of()))
        return with_slot.withColumn("shard", owners[col("virtual_slot")])

    def write_shards(
        self, df: DataFrame, path: str, records: Records | None = None
    ) -> None:
        """Write evenly sized Parquet files to a new directory, partitioned by ``shard``."""
        sharded = self.assign(df, records).hint("rebalance", "shard")
        sharded.write.partitionBy("shard").parquet(path)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save this version atomically under ``location``, failing if it already exists."""
        version_dir = Folder(spark, f"{location}/v{self.version}")
        if version_dir.exists():
            raise FileExistsError(version_dir.uri)
        list_type = pa.list_(pa.int64())
        list_fields = ("owners", "sizes", "spread_groups")
        list_columns = {
            name: pa.array([getattr(self, name)], list_type) for name in list_fields
        }
        staging_dir = UniqueFolder(spark, f"{location}/_draft")
        table = pa.table(
            {"version": [self.version], "shards": [self.shards], **list_columns}
        )
        spark.createDataFrame(table).write.mode("append").parquet(staging_dir.uri)
        staging_dir.rename(version_dir)

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        if version is None:
            names = Folder(spark, location).children()
            version = max(int(name[1:]) for name in names if name.startswith("v"))
        return cls(**spark.read.parquet(f"{location}/v{version}").first().asDict())

    def _slot(self, records: Records) -> Column:
        is_oversized = records.group.isin(list(self.spread_groups))
        key = when(is_oversized, records.identity).otherwise(records.group)
        return pmod(key, lit(len(self.owners))).cast("int")


def virtual_slot_shards(
    spark: SparkSession, data_dir: str, shards: int = 40, map_path: str | None = None
) -> DataFrame:
    """Save a slot map that balances shards by bytes and return each document's assignment.

    ``slot`` is the document's zero-based position within its shard, ordered by virtual slot.
    """
    doc_records = Records.of()
    doc_metadata = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            doc_records.size.alias("size"),
            crc32(coalesce("text", lit(""))).alias("text_crc32"),
            doc_records.group.alias("group"),
        )
    )
    records = Records(col("group"), doc_records.identity, col("size"))
    map_path = map_path or scratch_path(spark, "slot-map")
    SlotMap.plan(doc_metadata, shards, records=records).save(spark, map_path)
    slot_map = SlotMap.load(spark, map_path)
    shard_groups = OrderedGroups(
        slot_map.assign(doc_metadata, records),
        ["shard"],
        ["virtual_slot", "group", "doc_id"],
    )
    return shard_groups.scan(number=row_number()).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        (col("number") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )
