"""A truncated SVD that is updated incrementally with each load, without rereading earlier loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.factorization.ratings import (
    aggregate_to_cells,
    filter_valid_ratings,
)
from rankmargin.operators.factorization.svd import Svd, updated_svd
from rankmargin.plans.frames import create_local_df
from rankmargin.sources.versions import Version, VersionedStore

HISTORY_SCHEMA = "load date, component int, sigma double, distinct_items bigint, distinct_users bigint"
DEFAULT_RANK = 20
_VECTOR_TABLES = "item_vectors", "user_vectors"


class StoredSvd:
    """A versioned, incrementally updated truncated SVD.

    Each load commits a version with ``item_vectors``, ``user_vectors`` and ``singular_values``.
    The model starts at zero, and each update replaces it with the best low-rank approximation of
    the model plus the load. Truncation is lossy, so the result differs from the SVD of all loads
    combined. If ``rank`` is None, an update reuses the previous rank, initially ``DEFAULT_RANK``.
    """

    def __init__(self, spark: SparkSession, root: str, rank: int | None = None):
        self._folder = VersionedStore(spark, root)
        self._rank = rank

    def is_due(self, load_date: date) -> bool:
        """Return whether the load for ``load_date`` still needs to be applied.

        The model depends on load order, so an unapplied load older than the latest one raises
        ``ValueError``.
        """
        applied_dates = self._days()
        if (
            applied_dates
            and load_date < applied_dates[-1]
            and load_date not in applied_dates
        ):
            raise ValueError(
                f"The load of {load_date} comes too late: the model is at {applied_dates[-1]}"
            )
        return load_date not in applied_dates

    def update(self, load_date: date, ratings: DataFrame) -> bool:
        """Apply the valid ratings for ``load_date``. Return False if that load was already applied.

        The update is atomic: if it is interrupted, the previous version remains current.
        """
        if not self.is_due(load_date):
            return False
        latest = self._folder.latest()
        metadata = latest.facts if latest else {}
        rank = metadata.get("rank", DEFAULT_RANK) if self._rank is None else self._rank
        cells = aggregate_to_cells(filter_valid_ratings(ratings))
        result = updated_svd(self._read(latest) if latest else None, cells, rank)
        vectors = dict(
            zip(_VECTOR_TABLES, (result.vectors.items, result.vectors.users))
        )
        tables = self._folder.write(
            **vectors, singular_values=result.singular_values().coalesce(1)
        )
        id_counts = [self._folder.read(tables[name]).count() for name in _VECTOR_TABLES]
        load_dates = [*metadata.get("loads", []), load_date.isoformat()]
        self._folder.commit(
            latest,
            tables,
            loads=load_dates,
            rank=rank,
            sigma=result.sigma,
            ids=id_counts,
        )
        return True

    def current(self, as_of: date = date.max) -> Svd:
        """Return the model for loads up to ``as_of``, so later loads can be used to evaluate it."""
        version_number = sum(load_date <= as_of for load_date in self._days())
        if not version_number:
            raise FileNotFoundError(f"{self._folder.root} has no load up to {as_of}")
        return self._read(self._folder.version(version_number))

    def history(self) -> DataFrame:
        """Return the singular values and cumulative distinct id counts after each load."""
        rows = []
        for version_number, load_date in enumerate(self._days(), 1):
            metadata = self._folder.version(version_number).facts
            rows += [
                (load_date, *component, *metadata["ids"])
                for component in enumerate(metadata["sigma"], 1)
            ]
        return create_local_df(self._folder.spark, rows, HISTORY_SCHEMA)

    def _days(self) -> list[date]:
        latest = self._folder.latest()
        return (
            [date.fromisoformat(iso_date) for iso_date in latest.facts["loads"]]
            if latest
            else []
        )

    def _read(self, version: Version) -> Svd:
        sigma = version.facts["sigma"]
        table_files = (version.tables[name] for name in _VECTOR_TABLES)
        return Svd(sigma, FactorModel(*map(self._folder.read, table_files), len(sigma)))
