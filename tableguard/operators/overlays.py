"""Merge-on-read updates for a large intermediate table, where each iteration changes fewer keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tableguard.operators.joins import anti_join, stack
from tableguard.sources.scratch import materialize


@dataclass(frozen=True)
class Overlay:
    """A ``base`` table, overridden per ``key`` by replacement rows or tombstones in ``newer``."""

    base: DataFrame
    key: str
    newer: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The current rows, with all replacements and deletions applied."""
        if self.newer is None:
            return self.base
        live_rows = self.newer.where("_vacated IS NULL").drop("_vacated")
        return anti_join(self.base, self.newer, self.key).unionByName(live_rows)

    def replacing(self, keys: DataFrame, new_rows: DataFrame) -> "Overlay":
        """Return an overlay with ``new_rows`` replacing ``keys``, without rewriting the base."""
        tombstones = keys.select(self.key).distinct().withColumn("_vacated", lit(True))
        retained = [] if self.newer is None else [anti_join(self.newer, keys, self.key)]
        return Overlay(
            self.base, self.key, materialize(stack([new_rows, tombstones, *retained]))
        )
