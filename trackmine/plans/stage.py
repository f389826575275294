"""Materialise a shared intermediate once so later branches do not recompute it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from trackmine.session import shared_dir


def materialize(df: DataFrame, name: str = "stage", bucket_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a table under the cluster's checkpoint folder and read it back.

    The stored table cuts the lineage: a lost executor costs a re-read of stored rows, not a
    re-run of everything upstream, and the plan above it runs exactly once. With
    ``bucket_by`` the table is bucketed (and sorted) on those columns, so windows and
    aggregates keyed on them read it without another exchange.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    path = f"{shared_dir(spark)}/trackmine-{name}-{tag}"
    if not bucket_by:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"trackmine_{name}_{tag}"
    (
        df.write.option("path", path)
        .bucketBy(buckets, *bucket_by)
        .sortBy(*bucket_by)
        .saveAsTable(table)
    )
    return spark.table(table)
