"""DuckDB reference queries for the staged readings jobs."""

from tallyward.jobs.lake_sql import (
    LAST_WEEK,
    LATEST_READINGS,
    MONTH_START,
    NOW,
    utc_date_sql,
    relative_difference_sql,
)

FRESHNESS_BY_FEED = f"""
    SELECT feed_id, sla_minutes, max(loaded_at) AS max_date, count(landing_id) AS total_rows,
        CASE WHEN sla_minutes IS NULL THEN 'ERROR'
             WHEN max_date >= {NOW} - to_minutes(sla_minutes) THEN 'OK' ELSE 'KO' END AS result
    FROM feeds LEFT JOIN staged_readings USING (feed_id)
    GROUP BY feed_id, sla_minutes"""

FRESHNESS_BACKFILL = f"""
    WITH runs AS (
        SELECT feed_id, sla_minutes, {MONTH_START} + to_hours(unnest(range(1, 721))) AS executed_at
        FROM feeds WHERE sla_minutes IS NOT NULL),
    loads AS (
        SELECT DISTINCT feed_id, loaded_at,
            count(*) OVER (PARTITION BY feed_id ORDER BY loaded_at) AS rows_so_far
        FROM staged_readings)
    SELECT runs.feed_id, executed_at, loaded_at AS max_date, coalesce(rows_so_far, 0) AS total_rows,
        if(loaded_at >= executed_at - to_minutes(sla_minutes), 'OK', 'KO') AS result
    FROM runs ASOF LEFT JOIN loads ON runs.feed_id = loads.feed_id AND executed_at >= loaded_at"""

STALE_INTERVALS = f"""
    SELECT feed_id, loaded_at + to_minutes(sla_minutes) AS stale_from,
        lead(loaded_at) OVER (PARTITION BY feed_id ORDER BY loaded_at) AS stale_until,
        (epoch_us(coalesce(stale_until, {NOW})) - epoch_us(stale_from)) // 1000000 AS stale_seconds
    FROM (SELECT DISTINCT feed_id, loaded_at FROM staged_readings WHERE loaded_at <= {NOW})
    JOIN feeds USING (feed_id)
    QUALIFY coalesce(stale_until, {NOW}) > stale_from"""

DUPLICATE_KEYS = """
    SELECT meter_id, read_at, count(*) AS row_count,
        count(DISTINCT kwh) + CAST(bool_or(kwh IS NULL) AS BIGINT) AS kwh_values
    FROM staged_readings WHERE status <> 'ESTIMATED'
    GROUP BY meter_id, read_at HAVING row_count > 1"""

DUPLICATE_SERIALS = """
    SELECT upper(trim(serial_no, ' ')) AS serial_key, site.region AS region, count(*) AS row_count,
        count(DISTINCT serial_no) AS spellings, min(meter_id) AS first_meter_id
    FROM meters GROUP BY ALL HAVING row_count > 1"""

DUPLICATE_CLUSTERS = """
    WITH RECURSIVE keyed AS (SELECT *, upper(trim(serial_no, ' ')) AS serial FROM meters),
    ties AS (
        SELECT a.meter_id AS one, b.meter_id AS other FROM keyed a JOIN keyed b USING (serial)
        WHERE serial NOT IN ('', 'UNKNOWN')
        UNION
        SELECT a.meter_id, b.meter_id FROM keyed a JOIN keyed b USING (radio_addr)
        WHERE radio_addr <> ''),
    reach AS (
        SELECT one, other FROM ties
        UNION
        SELECT reach.one, ties.other FROM reach JOIN ties ON reach.other = ties.one)
    SELECT one AS meter_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY one HAVING cluster_size > 1"""

UNIQUENESS_BACKFILL = f"""
    WITH loads AS (SELECT reading_id, {utc_date_sql("loaded_at")} AS landed_on FROM staged_readings),
    seen AS (
        SELECT load_day, reading_id, count(*) AS so_far,
            count(*) FILTER (landed_on < load_day) AS earlier
        FROM (SELECT DISTINCT landed_on AS load_day FROM loads) JOIN loads ON landed_on <= load_day
        GROUP BY ALL)
    SELECT load_day, CAST(sum(so_far) AS BIGINT) AS total_rows,
        count(*) FILTER (so_far > 1) AS duplicated_keys,
        count(*) FILTER (so_far > 1 AND earlier < 2) AS newly_duplicated,
        if(duplicated_keys = 0, 'OK', 'KO') AS result
    FROM seen GROUP BY load_day"""

NEW_DUPLICATES = f"""
    SELECT reading_id, count(*) FILTER (loaded_at < {LAST_WEEK}) AS earlier_rows,
        count(*) FILTER (loaded_at >= {LAST_WEEK}) AS new_rows,
        CASE earlier_rows WHEN 0 THEN 'WITHIN_LOAD' WHEN 1 THEN 'AGAINST_EARLIER'
            ELSE 'ALREADY_DUPLICATED' END AS kind
    FROM staged_readings GROUP BY reading_id HAVING new_rows > 0 AND count(*) > 1"""

QUARANTINED_READINGS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY reading_id ORDER BY loaded_at DESC, landing_id DESC) AS place
        FROM staged_readings)
    SELECT r.landing_id, r.reading_id, k.landing_id AS kept_landing_id,
        CASE WHEN r.reading_id IS NULL THEN 'NULL_KEY'
             WHEN r.landing_id = k.landing_id THEN 'REPLAY'
             WHEN r.meter_id IS NOT DISTINCT FROM k.meter_id
                 AND r.read_at IS NOT DISTINCT FROM k.read_at
                 AND r.kwh IS NOT DISTINCT FROM k.kwh THEN 'RESENT'
             ELSE 'SUPERSEDED' END AS reason
    FROM ranked r LEFT JOIN ({LATEST_READINGS}) k ON r.reading_id = k.reading_id
    WHERE place > 1 OR r.reading_id IS NULL"""

BATCH_CONTROL_TOTALS = f"""
    WITH batches AS (
        SELECT batch_id, announced, declared_rows, declared_kwh, count(landing_id) AS landed_rows,
            CAST(coalesce(sum(kwh), 0) AS DECIMAL(22, 3)) AS landed_kwh
        FROM (SELECT DISTINCT *, true AS announced FROM batch_manifests)
        FULL JOIN staged_readings USING (batch_id)
        GROUP BY ALL)
    SELECT batch_id, landed_rows, landed_kwh,
        {relative_difference_sql("declared_rows", "landed_rows")} AS rows_rel_diff,
        {relative_difference_sql("declared_kwh", "landed_kwh")} AS kwh_rel_diff,
        CASE WHEN announced IS NULL THEN 'ERROR'
             WHEN rows_rel_diff > 0.05 OR kwh_rel_diff > 0.05 THEN 'KO' ELSE 'OK' END AS result
    FROM batches"""

BATCH_DECISIONS = f"""
    SELECT batch_id, count(*) AS row_count,
        if(max(read_at) >= max(loaded_at) - to_minutes(1440), 'OK', 'KO') AS freshness,
        if(count(DISTINCT [reading_id]) = row_count, 'OK', 'KO') AS uniqueness,
        if({relative_difference_sql("declared_rows", "row_count")} > 0.05, 'KO', 'OK') AS consistency,
        'KO' NOT IN (freshness, uniqueness, consistency) AS published
    FROM (SELECT DISTINCT * FROM staged_readings)
    LEFT JOIN (SELECT DISTINCT * FROM batch_manifests) USING (batch_id)
    GROUP BY batch_id, declared_rows"""

_PARENTS = {"meter_id": "meters", "feed_id": "feeds", "batch_id": "batch_manifests"}

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{foreign_key}' AS column_name, {foreign_key} AS missing_id, count(*) AS row_count,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM staged_readings ANTI JOIN {parent_table} USING ({foreign_key})
    WHERE {foreign_key} IS NOT NULL GROUP BY {foreign_key}"""
    for foreign_key, parent_table in _PARENTS.items()
)
