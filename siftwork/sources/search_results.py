"""The two search result tables, and conversions to and from the common schema used by ``operators.hits``."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.text import column
from siftwork.operators.columns import union_by_name
from siftwork.sources.files import exists
from siftwork.sources.tables import REPO_RESULTS, USER_RESULTS, Table, offset_row_ids

# Evidence columns shown to curators for every entity kind.
SHARED_EVIDENCE = "html_url natural_language detected_language search_query search_term search_term_source".split()


@dataclass(frozen=True)
class EntityKind:
    """An entity type returned by a search, with its table, key column, text column and extra evidence columns."""

    name: str
    table: Table
    key: str
    text: str
    details: tuple[str, ...] = ()

    @property
    def evidence(self) -> dict[str, str]:
        """Mapping from each evidence column in the source table to its name in the hits schema."""
        return {
            self.text: "entity_text",
            **{name: name for name in (*SHARED_EVIDENCE, *self.details)},
        }

    def to_hits(self, df: DataFrame) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {self.key: "entity", self.text: "entity_text"}
        )
        return renamed_df.select(F.lit(self.name).alias("kind"), "*")

    def read_hits(self, spark: SparkSession, location: str) -> DataFrame:
        return self.to_hits(self.table.read(spark, location))

    def from_hits(self, hits: DataFrame) -> DataFrame:
        """Convert hits of this kind back to the source table's schema, appending columns that no table declares."""
        df = hits.filter(F.col("kind") == self.name).withColumnsRenamed(
            {"entity": self.key, "entity_text": self.text}
        )
        extra_columns = df.drop(
            "kind", *(name for kind in KINDS for name in kind.table.schema.names)
        ).columns
        return df.select(*self.table.schema.names, *map(column, extra_columns))


REPOSITORY = EntityKind("repo", REPO_RESULTS, "full_name", "description")
ACCOUNT = EntityKind("user", USER_RESULTS, "login", "bio", ("type", "location"))
KINDS = (REPOSITORY, ACCOUNT)


class SnapshotHits(NamedTuple):
    """Hits for each available snapshot. ``everything`` holds all rows read, for use as detector training data."""

    saved: DataFrame | None
    older: DataFrame | None
    fresh: DataFrame
    everything: DataFrame


@dataclass(frozen=True)
class Snapshots:
    """Input locations for one entity kind: the fresh crawl, older searches and the saved state, if any.

    If ``tagged``, a location contains multiple snapshots, identified by its ``snapshot`` column.
    """

    kind: EntityKind
    fresh: str
    older: str | None = None
    saved: str | None = None
    tagged: bool = False

    @classmethod
    def in_one_table(cls, kind: EntityKind, location: str) -> "Snapshots":
        return cls(kind, location, location, location, tagged=True)

    def read(
        self, spark: SparkSession, existing_hits: DataFrame | None = None
    ) -> SnapshotHits:
        """Read the hits, offsetting ``ord`` to avoid collisions across locations and with ``existing_hits``."""
        saved_location = (
            self.saved if self.saved and exists(spark, self.saved) else None
        )
        snapshot_locations = {
            "saved": saved_location,
            "older": self.older,
            "fresh": self.fresh,
        }
        hits_by_location = {}
        existing_dfs = (
            []
            if existing_hits is None or self.tagged
            else [existing_hits.filter(F.col("kind") == self.kind.name)]
        )
        for path in filter(None, dict.fromkeys(snapshot_locations.values())):
            hits = self.kind.read_hits(spark, path)
            used_id_dfs = [
                df.select("ord") for df in (*existing_dfs, *hits_by_location.values())
            ]
            hits_by_location[path] = (
                offset_row_ids(hits, union_by_name(*used_id_dfs), "ord")
                if used_id_dfs
                else hits
            )
        snapshot_dfs = [
            self._pick(hits_by_location[location], snapshot) if location else None
            for snapshot, location in snapshot_locations.items()
        ]
        return SnapshotHits(*snapshot_dfs, union_by_name(*hits_by_location.values()))

    def _pick(self, hits: DataFrame, snapshot: str) -> DataFrame:
        return (
            hits.filter(F.col("snapshot") == snapshot)
            if self.tagged
            else hits.withColumn("snapshot", F.lit(snapshot))
        )


def get_input_locations(inputs: Sequence[Snapshots]) -> list[str]:
    """Return the distinct input locations in sorted order."""
    return sorted(
        {
            path
            for source in inputs
            for path in (source.saved, source.older, source.fresh)
            if path
        }
    )


def load_hits(
    spark: SparkSession, directory: str, kinds: tuple[EntityKind, ...] = KINDS
) -> DataFrame:
    """Load hits for the given entity kinds from a directory of Parquet tables."""
    return union_by_name(
        *(kind.to_hits(kind.table.load(spark, directory)) for kind in kinds)
    )
