"""Jobs that extract data from relational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse import schemas
from gatepulse.sinks.tables import write_run
from gatepulse.workspace import materialize
