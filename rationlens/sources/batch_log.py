"""Incrementally updated Parquet tables with exactly-once batch commits.

Each batch writes one segment directory per table, followed by a commit marker with its batch ID. Readers only see
batches up to the latest marker, so an interrupted batch is invisible and can be retried under the same ID. Commits
alternate between two marker files, so one stays intact while the other is being written.

Segments use tiered compaction: every eighth batch is merged with the previous seven, every eighth merged segment
with the previous seven at its level, and so on. Both the segment count and write amplification grow only
logarithmically with the number of batches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from rationlens.operators.dedupe import KEY_HASH, first_per_key, key_hash
from rationlens.operators.joins import having_keys, lacking_keys
from rationlens.operators.pruning import build_range_filter
from rationlens.session import run_concurrently
from rationlens.sources import files
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import to_ddl, create_small_df

# Each level rotates through twice this many segment IDs, so a reader's snapshot survives at least this many commits.
COMPACT_EVERY = 8


@dataclass(frozen=True)
class Table:
    """A table definition. Batches are upserted on ``keys``, which must be non-null, or appended if there are none.

    If ``sorted_by`` is set, each file is sorted by that column so that filters on it can skip most of the data. Set
    ``bounds`` if the column has a fixed range, to avoid computing its min and max on each lookup.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    sorted_by: str | None = None
    bounds: tuple[int, int] | None = None

    @classmethod
    def holding(
        cls,
        name: str,
        rows: DataFrame,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
        bounds: tuple[int, int] | None = None,
    ) -> "Table":
        """Create a table definition from the schema of ``rows``."""
        return cls(name, to_ddl(dict(rows.dtypes)), tuple(keys), sorted_by, bounds)


@dataclass(frozen=True)
class BatchLog:
    """A single-writer commit log for the tables under ``root``. Batch IDs start at 0; each batch writes all tables."""

    spark: SparkSession
    root: str

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return self._last_marker()["batch"] + 1

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, using the schemas and keys recorded in the latest commit marker."""
        specs = self._last_marker()["tables"]
        return {
            spec["name"]: self.read(
                Table(spec["name"], spec["schema"], tuple(spec["keys"]))
            )
            for spec in specs
        }

    def commit(self, changes: Mapping[Table, DataFrame]) -> None:
        """Atomically commit the next batch across the given tables."""
        batch, tables = self.next_batch(), list(changes)
        # Write the first table on its own so that concurrent writes do not each try to populate a shared cache.
        for group in (tables[:1], tables[1:]):
            run_concurrently(
                self.spark,
                {
                    table: partial(self._write, table, changes[table], batch)
                    for table in group
                },
            )
        files.write_note(
            self.spark,
            self._marker(batch),
            {"batch": batch, "tables": list(map(asdict, changes))},
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the last committed batch."""
        segments = _segment_ids(self.next_batch())
        if not table.keys or len(segments) < 2:
            return self._scan(table, segments).drop("age")
        # The oldest segment is the largest, so shuffle only those of its rows that a later change may replace.
        base = self._scan(table, segments[:1]).drop("age")
        changes = self._scan(table, segments[1:])
        return lacking_keys(base, changes, table.keys).unionByName(
            _get_latest_per_key(changes, table)
        )

    def look_up(
        self,
        table: Table,
        lookup_df: DataFrame,
        keys: Sequence[str],
        *,
        exact: bool = True,
        ranges: Column | None = None,
    ) -> DataFrame:
        """Return the rows of a sorted table that match ``lookup_df`` on ``keys``. Reads ``lookup_df`` several times.

        The scan is pruned to the sort column ranges that cover ``lookup_df``; pass ``ranges`` to reuse a predicate
        from ``build_range_filter``. With ``exact=False``, the result may include unmatched rows, which saves a join.
        If ``lookup_df`` has a ``key_hash`` column, the result does too, and joining on it shuffles the matched rows
        only once.
        """
        segments = _segment_ids(self.next_batch())
        stored = self._scan(table, segments)
        if segments:
            if ranges is None:
                ranges = build_range_filter(lookup_df, table.sorted_by, table.bounds)
            stored = having_keys(stored.where(ranges), lookup_df, keys, exact)
        hash_columns = [key_hash(keys)] if KEY_HASH in lookup_df.columns else []
        if len(segments) < 2 or not table.keys:
            return stored.select("*", *hash_columns).drop("age")
        # Keys are unique within a segment, so a map-side sort would use memory and barely reduce the shuffle.
        return _get_latest_per_key(
            stored.repartition(*hash_columns, *keys), table, *hash_columns
        )

    def _write(self, table: Table, rows: DataFrame, batch: int) -> None:
        *unchanged, target = _segment_ids(batch + 1)
        if to_compact := _segment_ids(batch)[len(unchanged) :]:
            rows = _get_latest_per_key(
                self._scan(table, to_compact).unionByName(
                    rows.withColumn("age", lit(0))
                ),
                table,
            )
        if table.sorted_by:
            rows = rows.sortWithinPartitions(table.sorted_by)
        replace_table(rows, self._folder(table, target))

    def _scan(self, table: Table, segments: Sequence[int]) -> DataFrame:
        """Read ``segments``, ordered oldest first, and add an ``age`` column where 1 is the newest segment."""
        if not segments:
            return create_small_df(self.spark, [], f"{table.schema}, age bigint")
        reader = self.spark.read.schema(f"{table.schema}, part int").option(
            "basePath", f"{self.root}/{table.name}"
        )
        df = reader.parquet(*[self._folder(table, segment) for segment in segments])
        return df.withColumn(
            "age", array_position(lit(segments[::-1]), col("part"))
        ).drop("part")

    def _last_marker(self) -> dict:
        markers = filter(
            None,
            (files.read_metadata(self.spark, self._marker(batch)) for batch in (0, 1)),
        )
        return max(
            markers,
            key=lambda marker: marker["batch"],
            default={"batch": -1, "tables": []},
        )

    def _marker(self, batch: int) -> str:
        return f"{self.root}/committed_{'odd' if batch % 2 else 'even'}.json"

    def _folder(self, table: Table, segment: int) -> str:
        return f"{self.root}/{table.name}/part={segment}"


def _segment_ids(batches: int, level: int = 0) -> list[int]:
    """Return the live segment IDs, oldest first. Each base-``COMPACT_EVERY`` digit of ``batches`` sizes one level."""
    if not batches:
        return []
    carry, digit = divmod(batches, COMPACT_EVERY)
    ids_per_level = 2 * COMPACT_EVERY
    return _segment_ids(carry, level + 1) + [
        level * ids_per_level + i % ids_per_level
        for i in range(batches - digit, batches)
    ]


def _get_latest_per_key(
    rows: DataFrame, table: Table, *aggregates: Column
) -> DataFrame:
    return (
        first_per_key(rows, table.keys, ["age"], *aggregates) if table.keys else rows
    ).drop("age")
