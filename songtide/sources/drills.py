"""Inject write failures to test a job's recovery on a copy of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from songtide.sources.tables import Table


class StoppedWrite(RuntimeError):
    """Raised when an injected fault interrupts a write."""


class FaultInjectingTable(Table):
    """A table whose writes fail after the first partition, simulating a killed application."""

    @classmethod
    def of(cls, table: Table) -> FaultInjectingTable:
        """Create a fault-injecting table with the same path and layout as ``table``."""
        return cls(table.spark, table.path, table.layout)

    def overwrite(self, df: DataFrame, is_repartitioned: bool = False) -> None:
        """Overwrite only the lowest-valued partition in ``df``, then raise ``StoppedWrite``."""
        partition_col = col(self.layout.partition)
        first_partition = df.agg(F.min(partition_col)).first()[0]
        super().overwrite(df.filter(partition_col == first_partition), is_repartitioned)
        raise StoppedWrite(f"{self.path} was written up to partition {first_partition}")
