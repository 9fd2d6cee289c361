"""DuckDB SQL reference implementations of the queries in :mod:`tallymap.plans.video_profile`."""

_FEATURE_COLUMNS = (
    "video_length",
    "video_language",
    "video_upload_date",
    "video_quality",
)
_COUNT_COLUMNS = ("video_id", "view_count", "view_date", "received_at")
_JOINED = "video_counts LEFT JOIN video_features USING (video_id)"

# The name, source and columns of each profiled relation.
_RELATIONS = (
    ("counts", "video_counts", _COUNT_COLUMNS),
    ("features", "video_features", ("video_id", *_FEATURE_COLUMNS)),
    ("joined", _JOINED, (*_COUNT_COLUMNS, *_FEATURE_COLUMNS)),
)

COLUMN_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation_name, '{column}' AS column_name, count({column}) AS n_values,
           avg({numeric_expr}) AS mean_value, stddev_samp({numeric_expr}) AS stddev_value,
           min({column})::varchar AS min_text, max({column})::varchar AS max_text
    FROM {source}"""
    for relation, source, columns in _RELATIONS
    for column in columns
    for numeric_expr in [
        column if column in ("view_count", "video_length") else "NULL::double"
    ]
    if column not in ("video_id", "received_at")
)

NULL_AUDIT = " UNION ALL ".join(f"""
    SELECT '{relation}' AS relation_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null
    FROM {source}""" for relation, source, columns in _RELATIONS for column in columns)

TOTAL_VIEWS = """
    SELECT video_id, count(*) AS n_rows, sum(view_count)::bigint AS total_views,
           avg(view_count) AS mean_views, max(view_count) AS max_views
    FROM video_counts GROUP BY video_id
"""

TOTALS_SUMMARY = f"""
    SELECT count(*) AS n_videos, count(total_views) AS n_totals, avg(total_views) AS mean_total,
           stddev_samp(total_views) AS stddev_total,
           min(total_views) AS min_total, max(total_views) AS max_total,
           (SELECT min(view_date) FROM video_counts) AS first_date,
           (SELECT max(view_date) FROM video_counts) AS last_date
    FROM ({TOTAL_VIEWS})
"""

DAILY_ROW_COUNTS = """
    SELECT row_number() OVER (ORDER BY view_date DESC NULLS LAST)::int AS place, view_date,
           count(*) AS n_rows, count(DISTINCT video_id) AS n_videos
    FROM video_counts GROUP BY view_date
"""

FEATURE_VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column}::varchar AS category, count(*) AS n_videos
    FROM video_features GROUP BY {column}"""
    for column in ("video_upload_date", "video_language", "video_quality")
)

COUNTS_WITH_FEATURES = f"""
    SELECT video_id, view_count, view_date, 1 AS user_id, {", ".join(_FEATURE_COLUMNS)} FROM {_JOINED}
"""

KEY_COVERAGE = """
    SELECT video_id, 'video_features' AS missing_from, count(*) AS n_count_rows
    FROM video_counts ANTI JOIN video_features USING (video_id) GROUP BY video_id
    UNION ALL
    SELECT video_id, 'video_counts', 0 FROM video_features ANTI JOIN video_counts USING (video_id)
"""

DAY_GAPS = """
    WITH days AS (
        SELECT video_id, view_date, count(*) AS n_rows,
               min(view_date) OVER () AS span_start, max(view_date) OVER () AS span_end,
               lag(view_date) OVER (PARTITION BY video_id ORDER BY view_date) AS day_before
        FROM video_counts WHERE view_date IS NOT NULL GROUP BY video_id, view_date)
    SELECT video_id, min(view_date) AS first_date, max(view_date) AS last_date,
           count(*)::int AS n_days, (span_end - span_start + 1 - count(*))::int AS missing_days,
           greatest(max(view_date - coalesce(day_before + 1, span_start)),
                    span_end - max(view_date))::int AS longest_gap,
           (sum(n_rows) - count(*))::bigint AS extra_rows
    FROM days GROUP BY video_id, span_start, span_end
"""

DAYS_TO_PEAK = """
    WITH peaks AS (
        SELECT video_id, view_count AS peak_views, view_date AS peak_date
        FROM video_counts WHERE view_count IS NOT NULL AND view_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY view_count DESC, view_date) = 1)
    SELECT video_id, peak_views, peak_date, last_date,
           (peak_date - video_upload_date)::int AS days_to_peak,
           (last_date - video_upload_date)::int AS days_to_last_seen
    FROM (SELECT video_id, max(view_date) AS last_date FROM video_counts GROUP BY video_id)
    LEFT JOIN peaks USING (video_id) LEFT JOIN video_features USING (video_id)
"""

HISTOGRAMS = f"""
    WITH cells AS (
        SELECT 'view_count' AS column_name, view_count::bigint AS v FROM video_counts
        UNION ALL SELECT 'video_length', video_length FROM {_JOINED}),
    ends AS (
        SELECT column_name, min(v) AS lo, max(v) AS hi FROM cells WHERE v IS NOT NULL GROUP BY ALL),
    filled AS (
        SELECT column_name, count(*) AS n_rows,
               CASE WHEN hi = lo THEN 0 WHEN v = hi THEN 19
                    ELSE 20 * (v - lo) // (hi - lo) END AS bin_no
        FROM cells JOIN ends USING (column_name) WHERE v IS NOT NULL GROUP BY ALL)
    SELECT column_name, bin_no::int AS bin_no, lo + bin_no * (hi - lo) / 20 AS bin_start,
           coalesce(n_rows, 0) AS n_rows
    FROM (SELECT *, unnest(range(20)) AS bin_no FROM ends)
    LEFT JOIN filled USING (column_name, bin_no)
"""

VIEW_COUNT_QUANTILES = """
    SELECT pct, sorted[(pct * n_values + 99) // 100] AS quantile_value, n_values
    FROM (SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS pct, count(*) AS n_values,
                 list(view_count ORDER BY view_count) AS sorted
          FROM video_counts WHERE view_count IS NOT NULL)
"""
