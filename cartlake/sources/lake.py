"""The data lake: six typed, append-only Parquet tables that may contain duplicates or multiple versions of a row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Entity,
)
from cartlake.session import run_concurrently
from cartlake.sources import storage


def table_path(spark: SparkSession, folder: str, entity: Entity) -> str:
    """Resolve the path of an entity's table.

    Prefers ``lake_<name>.parquet``, used in folders that also hold other data, and falls back to
    ``<name>``, as written by ingestion.
    """
    prefixed_path = f"{folder}/lake_{entity.name}.parquet"
    return (
        prefixed_path
        if storage.exists(spark, prefixed_path)
        else f"{folder}/{entity.name}"
    )


class Lake:
    """The six lake tables as DataFrames.

    Each table is loaded lazily and its file listing is fixed on first use, so all plans built on one
    ``Lake`` see the same snapshot while ingestion continues to append.
    """

    def __init__(self, loader: Callable[[Entity], DataFrame]):
        self.table = cache(loader)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Lake:
        return cls(
            lambda entity: spark.read.schema(entity.schema).parquet(
                table_path(spark, folder, entity)
            )
        )

    @classmethod
    def of_files(cls, spark: SparkSession, files: Mapping[str, Sequence[str]]) -> Lake:
        """Open a subset of a lake. ``files`` maps table names to URIs as returned by ``DataFrame.inputFiles``."""
        return cls(
            lambda entity: spark.read.schema(entity.schema).parquet(
                *map(unquote, files[entity.name])
            )
        )

    def replacing(self, **tables: DataFrame) -> Lake:
        """Return a lake with the named tables replaced by the given DataFrames."""
        return Lake(
            lambda entity: (
                tables[entity.name] if entity.name in tables else self.table(entity)
            )
        )

    def plus(self, incoming: Lake) -> Lake:
        """Return a lake that unions each table with the corresponding table in ``incoming``."""
        return Lake(
            lambda entity: self.table(entity).unionByName(incoming.table(entity))
        )

    def narrowed(self, columns: Mapping[Entity, Sequence[str]]) -> Lake:
        """Return a lake with only the given tables, projected to the given columns."""
        return Lake(lambda entity: self.table(entity).select(*columns[entity]))

    def held_in(self, scratch: storage.Scratch, *entities: Entity) -> Lake:
        """Return a lake with the given tables materialized in ``scratch``, for plans that read them repeatedly."""
        tables = [self.table(entity) for entity in entities]
        materialized = run_concurrently(tables[0].sparkSession, scratch.hold, tables)
        return self.replacing(
            **{entity.name: df for entity, df in zip(entities, materialized)}
        )

    def check_readable(self) -> None:
        """Raise unless all six tables exist and can be read."""
        run_concurrently(
            self.orders.sparkSession,
            DataFrame.isEmpty,
            [self.table(entity) for entity in ENTITIES],
        )

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.table(ORDER_ITEMS)

    @property
    def order_payments(self) -> DataFrame:
        return self.table(ORDER_PAYMENTS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def sellers(self) -> DataFrame:
        return self.table(SELLERS)
