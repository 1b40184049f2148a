"""Compute metrics for multiple freshness and uniqueness checks in a single table scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import hash_if_long, build_shared_scan
from tallyward.operators.freshness import as_timestamp
from tallyward.operators.uniqueness import select_key_parts
from tallyward.schemas import STRING


def measure_table(
    df: DataFrame,
    wheres: Sequence[str | None],
    times: Mapping[int, str],
    keys: Mapping[int, str],
) -> DataFrame:
    """Return ``total_rows``, ``duplicated_keys`` and ``max_micros`` per filter, in input order.

    A probe is a filter index with a timestamp expression in ``times`` or a key expression in
    ``keys``. Each row is counted once per matching probe, under that probe's key, so an expression
    is never evaluated on rows its filter excludes. Rows matching no filter are skipped in the scan,
    and a probe without a key shuffles one row per task. The latest timestamp is returned in
    microseconds because Python's datetime cannot represent every Spark timestamp.
    """
    scanned, filters = build_shared_scan(df, wheres)
    matching_probes = F.array(
        *(F.when(cond, index) for index, cond in enumerate(filters))
    )
    probe, row_count = F.col("_probe"), F.col("_rows")
    exploded = (
        scanned.withColumn("_probe", matching_probes)
        .withColumn("_probe", F.explode(probe))
        .filter(probe.isNotNull())
    )

    def when_probe_uses(
        sql: str, probe_sql: Mapping[int, str], value: Column
    ) -> Column:
        return F.when(
            probe.isin([index for index in probe_sql if probe_sql[index] == sql]), value
        )

    projections, key_parts = {"_probe": probe}, []
    for i, sql in enumerate(dict.fromkeys(keys.values())):
        key_schema = select_key_parts(df, sql).schema.toNullable()
        key = F.expr(f"struct({sql}\n)") if sql.strip() != "*" else F.struct(df["*"])
        projections[f"key_{i}"] = when_probe_uses(sql, keys, key.cast(key_schema))
        for field in key_schema:
            part = F.col(f"key_{i}.{field.name}")
            key_parts.append(hash_if_long(part) if field.dataType == STRING else part)
    time_cols = {
        sql: f"time_{i}" for i, sql in enumerate(dict.fromkeys(times.values()))
    }
    projections |= {
        name: when_probe_uses(sql, times, F.expr(sql))
        for sql, name in time_cols.items()
    }
    grouped = (
        exploded.select(*(value.alias(name) for name, value in projections.items()))
        .groupBy(probe, *key_parts)
        .agg(
            F.count("*").alias("_rows"),
            *(F.max(name).alias(name) for name in time_cols.values()),
        )
    )

    def build_probe_metrics(index: int) -> Column:
        max_time = F.lit(None).cast("timestamp")
        if index in times:
            max_time = F.max(F.when(probe == index, F.col(time_cols[times[index]])))
            max_time = as_timestamp(df, times[index], max_time)
        duplicate_count = F.when(
            F.lit(index in keys), F.count_if((probe == index) & (row_count > 1))
        )
        return F.struct(
            F.zeroifnull(F.sum(F.when(probe == index, row_count))).alias("total_rows"),
            duplicate_count.alias("duplicated_keys"),
            F.unix_micros(max_time).alias("max_micros"),
        )

    metrics = F.array(*map(build_probe_metrics, range(len(wheres)))).alias("measures")
    return grouped.agg(metrics).select(F.inline("measures"))
