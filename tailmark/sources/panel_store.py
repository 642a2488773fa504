"""The stored exposure panel, partitioned by date in both CSV and Parquet."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import STYLE_FACTORS
from tailmark.functions.dates import is_in_dates
from tailmark.operators.panel_windows import DateDigest, PanelWindows
from tailmark.runtime import checkpoint, run_concurrently, run_with_bounded_concurrency
from tailmark.sources import folders
from tailmark.sources.files import (
    TWIN_FORMATS,
    empty_table,
    read_table_or_empty,
    write_table,
    write_twins,
)

_PANEL_SCHEMA = "trade_date date, ticker string, " + ", ".join(
    f"{name} double" for name in ["ret", *STYLE_FACTORS]
)

# Tombstone version for a date that was removed from the panel.
_EMPTY = "empty"

Versions = Mapping[datetime.date, str]


class PanelChanges(NamedTuple):
    added: list[datetime.date]
    restated: list[datetime.date]
    removed: list[datetime.date]


@dataclass(frozen=True)
class PanelStore:
    """Two date-partitioned tables, ``root/csv`` and ``root/parquet``, with version metadata for each date.

    A date's version is cleared before its partitions are written and committed only afterwards, so the next run
    retries any interrupted write. A date removed from the panel keeps its partitions, with no rows.
    """

    spark: SparkSession
    root: str

    def write(self, panel: DataFrame, versions: Versions | None = None) -> None:
        """Overwrite both tables with a checkpointed panel. ``versions`` defaults to a hash of each date's rows."""
        self._note("versions", {})
        versions, _ = run_concurrently(
            self.spark,
            lambda: _compute_date_hashes(panel) if versions is None else versions,
            lambda: write_twins(panel, self.root, ["trade_date"], whole=True),
        )
        self._note("versions", versions)

    def refresh(self, panel: DataFrame) -> PanelChanges:
        """Incrementally sync the store with a precomputed, checkpointed panel."""
        return self.update(
            _compute_date_hashes(panel),
            lambda dates: panel.filter(is_in_dates("trade_date", dates)),
        )

    def windows(self, bars: DataFrame, market_caps: DataFrame) -> PanelWindows:
        """Compute the target versions from the inputs, examining only dates with new or changed bars."""
        stored_digests = {
            date: DateDigest(*digest) for date, digest in self._noted("bars").items()
        }
        windows = PanelWindows.of(bars, market_caps, stored_digests)
        self._note("bars", windows.digests)
        return windows

    def changes(self, target_versions: Versions) -> PanelChanges:
        """Return the dates to add, restate and remove for the store to match ``target_versions``."""
        committed_versions = self._noted("versions")
        listings = [
            folders.list_partitions(self.spark, f"{self.root}/{fmt}", "trade_date")
            for fmt in TWIN_FORMATS
        ]
        dates = {
            name: datetime.date.fromisoformat(name)
            for listing in listings
            for name in listing
        }
        current_versions = {
            date: (
                committed_versions.get(date)
                if all(name in listing for listing in listings)
                else None
            )
            for name, date in dates.items()
        }
        active_dates = {
            date for date, version in current_versions.items() if version != _EMPTY
        }
        restated = [
            date
            for date in active_dates & target_versions.keys()
            if current_versions[date] != target_versions[date]
        ]
        return PanelChanges(
            sorted(target_versions.keys() - active_dates),
            sorted(restated),
            sorted(active_dates - target_versions.keys()),
        )

    def update(
        self,
        target_versions: Versions,
        get_rows: Callable[[Sequence[datetime.date]], DataFrame],
    ) -> PanelChanges:
        """Write new and stale partitions, truncate those absent from ``target_versions``, and skip the rest."""
        added, restated, removed = changes = self.changes(target_versions)
        if not any(changes):
            return changes
        changed_dates = {*added, *restated, *removed}
        unchanged_versions = {
            date: version
            for date, version in self._noted("versions").items()
            if date not in changed_dates
        }
        self._note("versions", unchanged_versions)
        if added or restated:
            write_twins(
                checkpoint(get_rows(added + restated)), self.root, ["trade_date"]
            )
        empty_df = empty_table(self.spark, _PANEL_SCHEMA).drop("trade_date")
        removed_partitions = (
            (f"{self.root}/{fmt}/trade_date={date}", fmt)
            for date in removed
            for fmt in TWIN_FORMATS
        )
        run_with_bounded_concurrency(
            self.spark,
            (
                partial(write_table, empty_df, *partition)
                for partition in removed_partitions
            ),
        )
        self._note(
            "versions",
            unchanged_versions | dict(target_versions) | dict.fromkeys(removed, _EMPTY),
        )
        return changes

    def read(self, fmt: str = "parquet") -> DataFrame:
        return read_table_or_empty(self.spark, f"{self.root}/{fmt}", _PANEL_SCHEMA, fmt)

    def _note(self, name: str, by_date: Mapping[datetime.date, object]) -> None:
        folders.write_metadata(
            self.spark,
            f"{self.root}/_{name}",
            {str(date): value for date, value in by_date.items()},
        )

    def _noted(self, name: str) -> dict:
        by_date = folders.read_metadata(self.spark, f"{self.root}/_{name}") or {}
        return {
            datetime.date.fromisoformat(date): value for date, value in by_date.items()
        }


def _compute_date_hashes(panel: DataFrame) -> Versions:
    digest = F.concat_ws(
        "-", F.count("*"), F.bit_xor(F.xxhash64("ticker", "ret", *STYLE_FACTORS))
    )
    return dict(panel.groupBy("trade_date").agg(digest).collect())
