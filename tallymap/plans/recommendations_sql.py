"""DuckDB reference SQL for the :mod:`tallymap.plans.recommendations` queries that train no model."""

_RECENT_RATINGS_CTE = """
    WITH dated AS (
        SELECT *, make_timestamp(epoch_us(rated_at))::date AS day FROM video_ratings
        WHERE video_id IS NOT NULL AND rating IS NOT NULL),
    training AS (FROM dated WHERE day < (SELECT max(day) - 2 FROM dated)),
    recent AS (
        SELECT *, (SELECT avg(rating) FROM training) AS global_mean,
               (SELECT avg(rating) FROM training WHERE user_id = dated.user_id) AS user_mean,
               (SELECT avg(rating) FROM training WHERE video_id = dated.video_id) AS video_mean
        FROM dated WHERE day >= (SELECT max(day) - 2 FROM dated))
"""

COLD_START_AUDIT = _RECENT_RATINGS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{status}' AS status, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT video_id) AS n_videos
    FROM recent WHERE user_mean IS {user_null_check} AND video_mean IS {video_null_check}"""
    for status, user_null_check, video_null_check in (
        ("scorable", "NOT NULL", "NOT NULL"),
        ("new_user", "NULL", "NOT NULL"),
        ("new_video", "NOT NULL", "NULL"),
        ("both_new", "NULL", "NULL"),
    )
)

BASELINE_ERRORS = _RECENT_RATINGS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{predictor}' AS predictor, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse,
           avg(miss) AS mean_abs, stddev_samp(miss) AS stddev_abs, max(miss) AS max_abs
    FROM (SELECT abs({predictor} - rating) AS miss FROM recent
          WHERE user_mean IS NOT NULL AND video_mean IS NOT NULL)"""
    for predictor in ("global_mean", "user_mean", "video_mean")
)
