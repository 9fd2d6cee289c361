"""Training data selection for the survival classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The classifier's inputs, in the order of the feature vector.
INPUT_COLUMNS = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")


def has_complete_inputs() -> Column:
    """Return a predicate for passengers with no null or NaN inputs. Blank strings are allowed."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in INPUT_COLUMNS)
    return expr(f"{all_not_null} AND NOT isnan(age) AND NOT isnan(fare)")


def get_labelled_examples(passengers: DataFrame, *keys: str) -> DataFrame:
    """Select ``keys``, ``label`` and inputs for passengers with all inputs and a known outcome."""
    complete_df = passengers.filter("survived IN (0, 1)").filter(has_complete_inputs())
    return complete_df.selectExpr(*keys, "survived AS label", *INPUT_COLUMNS)
