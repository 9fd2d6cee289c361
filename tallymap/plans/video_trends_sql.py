"""DuckDB SQL reference implementations of the queries in :mod:`tallymap.plans.video_trends`."""


def _indicators_sql(
    relation: str, keys: str = "video_id", window_days: str = "3"
) -> str:
    """Build SQL for the three means and trend ratio from rows with period bounds and a median."""
    return f"""
    SELECT {keys}, any_value(median_views) AS median_views, count(*) AS n_rows,
           sum(view_count)::bigint AS total_views, max(view_date) AS last_date,
           round_even(avg(view_count), 0)::bigint AS count_mean,
           round_even(avg(view_count) FILTER (view_date - first_day < {window_days}), 0)::bigint
               AS count_start,
           round_even(avg(view_count) FILTER (last_day - view_date < {window_days}), 0)::bigint
               AS count_end,
           count_start / nullif(count_end, 0) AS trend_ratio
    FROM {relation} GROUP BY {keys}"""


def _rating_sql(
    indicators: str, hot_below: str = "0.5", stable_below: str = "1.25"
) -> str:
    return f"""
    SELECT *, CASE WHEN count_mean > median_views AND trend_ratio < {hot_below} THEN 3
                   WHEN count_mean > median_views AND trend_ratio < {stable_below} THEN 2
                   ELSE 1 END AS rating
    FROM ({indicators})"""


def _with_period_stats_sql(counts: str, median_window: str = "") -> str:
    return f"""(
    SELECT *, min(view_date) OVER () AS first_day, max(view_date) OVER () AS last_day,
           quantile_disc(view_count, 0.5) OVER ({median_window}) AS median_views
    FROM {counts})"""


def video_ratings_sql(counts: str = "video_counts") -> str:
    """Build SQL for the indicators and rating of every video in a relation of daily counts."""
    return _rating_sql(_indicators_sql(_with_period_stats_sql(counts)))


def _period_ratings_sql(period_end_dates: str) -> str:
    relation = f"""(
    SELECT *, as_of_date - 14 AS first_day, as_of_date AS last_day,
           quantile_disc(view_count, 0.5) OVER (PARTITION BY as_of_date) AS median_views
    FROM (SELECT unnest({period_end_dates})::date AS as_of_date FROM video_counts)
    JOIN video_counts ON view_date BETWEEN as_of_date - 14 AND as_of_date)"""
    return _rating_sql(_indicators_sql(relation, "as_of_date, video_id"))


_RATED_VIDEOS = f"({video_ratings_sql()})"

INDICATORS = f"SELECT video_id, count_mean, count_start, count_end, trend_ratio FROM {_RATED_VIDEOS}"

BUCKETS = f"""
    SELECT video_id, count_mean, trend_ratio, median_views, rating,
           ['Everything else', 'Stable and popular', 'Hot'][rating] AS bucket
    FROM {_RATED_VIDEOS}
"""

BUCKET_SIZES = f"""
    SELECT rating, count(video_id) AS n_videos, coalesce(sum(n_rows), 0)::bigint AS n_rows,
           coalesce(sum(total_views), 0)::bigint AS total_views
    FROM (VALUES (1), (2), (3)) AS ratings(rating) LEFT JOIN {_RATED_VIDEOS} USING (rating)
    GROUP BY rating
"""

MASTER_TABLE = f"""
    SELECT video_id, view_count, view_date, 1 AS user_id,
           video_length, video_language, video_upload_date, video_quality,
           rating, (last_date - video_upload_date)::int AS days_to_last_seen
    FROM video_counts JOIN {_RATED_VIDEOS} USING (video_id) LEFT JOIN video_features USING (video_id)
"""

_HOT_ROWS_CTE = f"WITH hot AS (SELECT * FROM ({MASTER_TABLE}) WHERE rating = 3)"

HOT_STATISTICS = _HOT_ROWS_CTE + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count({column}) AS n_values, avg({column}) AS mean_value,
           stddev_samp({column}) AS stddev_value,
           min({column})::bigint AS min_value, max({column})::bigint AS max_value
    FROM hot""" for column in ("view_count", "video_length", "days_to_last_seen"))

HOT_MIX = _HOT_ROWS_CTE + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column} AS category, count(*) AS n_rows,
           count(DISTINCT video_id) AS n_videos, count(*) / (SELECT count(*) FROM hot) AS row_share
    FROM hot GROUP BY {column}""" for column in ("video_language", "video_quality"))

AGE_DISTRIBUTION = f"""
    SELECT row_number() OVER (ORDER BY rating, days_to_last_seen NULLS FIRST)::int AS place,
           rating, days_to_last_seen, count(DISTINCT video_id) AS n_videos, count(*) AS n_rows
    FROM ({MASTER_TABLE}) GROUP BY rating, days_to_last_seen
"""

TOP_HOT_BY_LANGUAGE = f"""
    SELECT video_language,
           row_number() OVER (PARTITION BY video_language ORDER BY count_end DESC, video_id)::int
               AS place,
           video_id, count_end, trend_ratio
    FROM {_RATED_VIDEOS} JOIN video_features USING (video_id)
    WHERE rating = 3 AND video_language IS NOT NULL QUALIFY place <= 20
"""

CHECK_SERIES = f"""
    WITH chosen AS (
        SELECT video_id, rating FROM {_RATED_VIDEOS}
        QUALIFY row_number()
            OVER (PARTITION BY rating ORDER BY count_mean DESC NULLS LAST, video_id) <= 10)
    SELECT video_id, view_date, rating,
           row_number() OVER (PARTITION BY video_id ORDER BY view_date)::int AS day_no,
           avg(view_count) AS mean_views
    FROM video_counts JOIN chosen USING (video_id)
    WHERE view_date IS NOT NULL GROUP BY video_id, view_date, rating
"""

NAMED_CURVES = """
    WITH rated AS (SELECT video_id, epoch_us(rated_at) // 86400000000 AS day FROM video_ratings)
    SELECT video_id,
           row_number() OVER (PARTITION BY video_id
               ORDER BY view_date NULLS FIRST, received_at, view_count NULLS FIRST) AS row_no,
           view_date, view_count, received_at, video_features.* EXCLUDE (video_id)
    FROM video_counts LEFT JOIN video_features USING (video_id)
    WHERE video_id = 1483
       OR video_id IN (SELECT video_id FROM rated WHERE day = (SELECT max(day) FROM rated))
"""

_DAILY_PERIOD_ENDS = (
    "generate_series(min(view_date) + 14, max(view_date), INTERVAL 1 DAY)"
)

BUCKET_HISTORY = f"""
    SELECT as_of_date, video_id, rating, trend_ratio FROM ({_period_ratings_sql(_DAILY_PERIOD_ENDS)})
"""

BUCKET_TRANSITIONS = f"""
    WITH rated AS (
        SELECT *, as_of_date = (SELECT max(view_date) FROM video_counts) AS is_new
        FROM ({_period_ratings_sql("[max(view_date) - 15, max(view_date)]")}))
    SELECT coalesce(earlier.rating, 0) AS old_rating, coalesce(later.rating, 0) AS new_rating,
           count(*) AS n_videos
    FROM (FROM rated WHERE NOT is_new) AS earlier
    FULL JOIN (FROM rated WHERE is_new) AS later USING (video_id)
    GROUP BY ALL
"""

_SETTING = "window_days, hot_below, stable_below"
_ROWS_PER_SETTING = f"""
    {_with_period_stats_sql("video_counts")}, unnest([1, 3, 7]) AS w(window_days),
    unnest([0.25, 0.5, 0.75]::double[]) AS h(hot_below),
    unnest([1, 1.25, 1.5]::double[]) AS s(stable_below)"""
_INDICATORS_PER_SETTING = _indicators_sql(
    _ROWS_PER_SETTING, f"video_id, {_SETTING}", "window_days"
)

THRESHOLD_SWEEP = f"""
    SELECT {_SETTING}, count(*) FILTER (rating = 3) AS n_hot,
           count(*) FILTER (rating = 2) AS n_stable, count(*) FILTER (rating = 1) AS n_other
    FROM ({_rating_sql(_INDICATORS_PER_SETTING, "hot_below", "stable_below")}) GROUP BY {_SETTING}
"""

_ROWS_BY_LANGUAGE = _with_period_stats_sql(
    "video_counts LEFT JOIN video_features USING (video_id)",
    "PARTITION BY video_language",
)

BUCKETS_BY_LANGUAGE = f"""
    SELECT video_id, video_language, median_views AS language_median, rating
    FROM ({_rating_sql(_indicators_sql(_ROWS_BY_LANGUAGE, "video_id, video_language"))})
"""
