"""DuckDB reference queries for the learning jobs that have a closed-form solution."""

from tallyward.jobs.lake_sql import LAST_WEEK, METRIC_SAMPLES, ROW_COUNTS, utc_date_sql

LEARNED_FRESHNESS_SLAS = f"""
    WITH gaps AS (
        SELECT feed_id, loaded_at < {LAST_WEEK} AS trains,
            CAST(ceil((epoch_us(loaded_at) - lag(epoch_us(loaded_at)) OVER in_time) / 60000000)
                AS BIGINT) AS gap
        FROM (SELECT DISTINCT feed_id, loaded_at FROM staged_readings WHERE feed_id IS NOT NULL)
        WINDOW in_time AS (PARTITION BY feed_id ORDER BY loaded_at)
        QUALIFY gap IS NOT NULL),
    learned AS (
        SELECT feed_id, count(*) AS training_gaps,
            list_sort(list(gap))[(95 * count(*) + 99) // 100] AS learned_sla_minutes
        FROM gaps WHERE trains GROUP BY feed_id HAVING training_gaps >= 3)
    SELECT feed_id, training_gaps, learned_sla_minutes, count(*) FILTER (NOT trains) AS test_gaps,
        count(*) FILTER (NOT trains AND gap > learned_sla_minutes) AS test_breaches
    FROM learned JOIN gaps USING (feed_id) GROUP BY ALL"""

LEARNED_METRIC_THRESHOLDS = f"""
    WITH training AS (
        SELECT *, first_value(rel_diff) OVER latest_first AS latest_rel_diff
        FROM ({METRIC_SAMPLES})
        WINDOW latest_first AS (PARTITION BY check_id, metric ORDER BY executed_at DESC)
        QUALIFY row_number() OVER latest_first > 1),
    centred AS (
        SELECT *, median(rel_diff) OVER (PARTITION BY check_id, metric) AS median_rel_diff
        FROM training)
    SELECT check_id, metric, count(*) AS samples, median_rel_diff,
        greatest(median_rel_diff + 4.5 * median(abs(rel_diff - median_rel_diff)), 0.01)
            AS learned_threshold,
        latest_rel_diff, latest_rel_diff > learned_threshold AS unusual
    FROM centred GROUP BY check_id, metric, median_rel_diff, latest_rel_diff HAVING samples >= 5"""

ROW_COUNT_FORECASTS = f"""
    WITH timed AS (
        SELECT *, max(executed_at) OVER (PARTITION BY check_id) AS last_at,
            (epoch_us(executed_at) - epoch_us(last_at)) / 3600000000 AS hours_on
        FROM ({ROW_COUNTS}))
    SELECT check_id, count(*) AS points, last_at,
        regr_intercept(total_rows, hours_on) AS fitted_rows,
        fitted_rows + 24 * regr_slope(total_rows, hours_on) AS forecast_rows
    FROM timed GROUP BY check_id, last_at HAVING points >= 5 AND min(hours_on) <= -1"""

FEED_VOLUME_ANOMALIES = f"""
    WITH calendar AS (
        SELECT feed_id, DATE '2024-01-01' + CAST(unnest(range(30)) AS INTEGER) AS load_day
        FROM feeds),
    volumes AS (
        SELECT feed_id, load_day, count(DISTINCT landing_id) AS actual_rows
        FROM calendar LEFT JOIN (SELECT *, {utc_date_sql("loaded_at")} AS load_day FROM staged_readings)
            USING (feed_id, load_day)
        GROUP BY ALL)
    SELECT v.*, avg(past.actual_rows) AS expected_rows,
        CASE WHEN abs(v.actual_rows - expected_rows) < 10 THEN NULL
             WHEN v.actual_rows < expected_rows / 2 THEN 'LOW'
             WHEN v.actual_rows > expected_rows * 2 THEN 'HIGH' END AS anomaly
    FROM volumes v
    JOIN volumes past ON v.feed_id = past.feed_id AND weekday(v.load_day) = weekday(past.load_day)
    WHERE v.load_day >= DATE '2024-01-24' AND past.load_day < DATE '2024-01-24'
    GROUP BY v.feed_id, v.load_day, v.actual_rows"""
