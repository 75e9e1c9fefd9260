"""Fixed names for current results.

Every run writes to new folders. A catalog view per result shows readers the
newest complete one, and tells the next run where it lies.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_LOCATION = "tillroll.location"


def show_as(spark: SparkSession, name: str, location: str) -> None:
    """Make the view ``name`` show the Parquet table at ``location``, in place of what it showed before."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_LOCATION}' = '{location}') AS SELECT * FROM parquet.`{location}`"
    )


def shown_location(spark: SparkSession, name: str) -> str | None:
    """Where the table that ``name`` shows lies; None if nothing has been shown under it yet."""
    if not spark.catalog.tableExists(name):
        return None
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(_LOCATION)
