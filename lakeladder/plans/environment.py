"""A named pipeline environment, such as dev or prod, with its own schemas and checkpoints."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeladder.session import scratch_folder
from lakeladder.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Environment:
    """A pipeline environment. It may share a warehouse and catalog with others, but never tables."""

    name: str
    warehouse: Warehouse

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z0-9_]+", self.name):
            raise ValueError(
                f"Name an environment with a-z, 0-9 and _, not {self.name!r}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Environment:
        """Create an empty environment in the session's shared scratch folder."""
        warehouse = Warehouse(spark, scratch_folder(spark, "trial"))
        return cls(f"trial_{uuid.uuid4().hex[:12]}", warehouse)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def bronze_schema(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_schema(self) -> str:
        return f"silver_{self.name}"

    def bronze(self, table: str) -> str:
        return f"{self.bronze_schema}.{table}"

    def silver(self, table: str) -> str:
        return f"{self.silver_schema}.{table}"

    def folder(self, subpath: str) -> str:
        """Return a folder path for this environment's non-table files."""
        return f"{self.warehouse.root}/env-{self.name}/{subpath}"

    def checkpoint(self, job: str) -> str:
        return self.folder(f"streams/{job}")

    def store(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and read it back."""
        self.warehouse.replace(table, df, partition_by)
        return self.warehouse.read(table)

    def read_bronze(self, table: str) -> DataFrame:
        return self.warehouse.read(self.bronze(table))

    def read_silver(self, table: str) -> DataFrame:
        return self.warehouse.read(self.silver(table))

    def tables(self) -> list[str]:
        """List the names of the stored bronze and silver tables."""
        return self.warehouse.tables(self.bronze_schema) + self.warehouse.tables(
            self.silver_schema
        )

    def sql(self, query: str) -> DataFrame:
        """Query files or this environment's tables, replacing ``{env}`` with its name."""
        for table in self.tables():
            self.warehouse.read(table)
        return self.spark.sql(query.replace("{env}", self.name))
