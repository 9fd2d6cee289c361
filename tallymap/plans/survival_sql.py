"""DuckDB reference SQL for the :mod:`tallymap.plans.survival` queries that train no model."""


def _is_not_nan_sql(column: str) -> str:
    # DuckDB can optimise isnan() away because Parquet statistics exclude NaN.
    return f"{column}::varchar NOT LIKE '%nan'"


CATEGORY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column}::varchar AS category, count(*) AS n_passengers,
           count(*) FILTER (survived IN (0, 1)) AS n_labelled,
           count(*) FILTER (survived = 1) / nullif(n_labelled, 0) AS survival_rate
    FROM passengers GROUP BY {column}""" for column in ("embarked", "sex", "pclass"))

LABELLED_PASSENGERS = f"""
    SELECT passenger_id, survived::double AS label, pclass, sex, age, sibsp, parch, fare, embarked
    FROM passengers
    WHERE survived IN (0, 1) AND {_is_not_nan_sql("age")} AND {_is_not_nan_sql("fare")} AND pclass IS NOT NULL
      AND sex IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL AND embarked IS NOT NULL
"""

CATEGORY_INDEX = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column} AS category,
           row_number() OVER (ORDER BY count(*) DESC, {column})::int - 1 AS category_no,
           count(*) AS n_rows
    FROM ({LABELLED_PASSENGERS}) GROUP BY {column}""" for column in ("sex", "embarked"))

FEATURE_VECTORS = f"""
    WITH dictionary AS (
        SELECT list(category ORDER BY category_no) FILTER (column_name = 'sex') AS sexes,
               list(category ORDER BY category_no) FILTER (column_name = 'embarked') AS ports
        FROM ({CATEGORY_INDEX}))
    SELECT passenger_id, label::int AS label,
           [pclass::double] || [(sex = known)::double FOR known IN array_pop_back(sexes)]
           || [age, sibsp, parch, fare]
           || [(embarked = known)::double FOR known IN array_pop_back(ports)] AS features
    FROM ({LABELLED_PASSENGERS}), dictionary
"""

SCALED_FEATURES = f"""
    SELECT passenger_id, slot_no,
           feature / nullif(stddev_samp(feature) OVER (PARTITION BY slot_no), 0) AS scaled_value
    FROM (SELECT passenger_id, generate_subscripts(features, 1)::int - 1 AS slot_no,
                 unnest(features) AS feature
          FROM ({FEATURE_VECTORS}))
    QUALIFY scaled_value != 0
"""

# ROC AUC is the normalised Mann-Whitney U statistic, computed from the survivors' mid-ranks.
FEATURE_ROC_AREAS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS score_name, count(*) FILTER (survived = 1) AS n_positive,
           count(*) FILTER (survived = 0) AS n_negative,
           (sum(mid_rank * survived) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS roc_area
    FROM (SELECT survived,
                 (rank() OVER (ORDER BY {column}) + count(*) OVER (ORDER BY {column})) / 2
                     AS mid_rank
          FROM passengers WHERE survived IN (0, 1) AND {_is_not_nan_sql(column)})"""
    for column in ("pclass", "age", "sibsp", "parch", "fare")
)

FARE_ROC_CURVE = f"""
    WITH scored AS (FROM passengers WHERE survived IN (0, 1) AND {_is_not_nan_sql("fare")})
    SELECT threshold,
           count(*) FILTER (fare >= threshold AND survived = 1) AS true_pos,
           count(*) FILTER (fare >= threshold AND survived = 0) AS false_pos,
           count(*) FILTER (fare < threshold AND survived = 1) AS false_neg,
           count(*) FILTER (fare < threshold AND survived = 0) AS true_neg,
           true_pos / nullif(true_pos + false_neg, 0) AS true_pos_rate,
           false_pos / nullif(false_pos + true_neg, 0) AS false_pos_rate
    FROM (SELECT DISTINCT fare AS threshold FROM scored), scored GROUP BY threshold
"""
