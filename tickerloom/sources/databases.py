"""Read and write relational tables over JDBC. The JDBC driver must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.schemas import Dataset


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``properties`` holds connection properties such as the user and password."""

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        spark: SparkSession,
        dataset: Dataset,
        split_by: str,
        connections: int = 32,
    ) -> DataFrame:
        """Read all rows in parallel, partitioned on the date or numeric column ``split_by``."""
        bounds_query = f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {self.name}) limits"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.properties)
        ).first()
        options = {"fetchsize": "10000", **self.properties}
        if lower_bound is not None:
            options.update(
                partitionColumn=split_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=str(connections),
            )
        df = spark.read.jdbc(self.url, self.name, properties=options)
        return df.select(
            *(col(name).cast(data_type) for name, data_type in dataset.columns.items())
        )

    def replace(self, df: DataFrame, connections: int = 32) -> None:
        """Truncate and reload the table, preserving its definition, keys and grants."""
        options = {
            "truncate": "true",
            "numPartitions": str(connections),
            **self.properties,
        }
        df.write.jdbc(self.url, self.name, mode="overwrite", properties=options)
