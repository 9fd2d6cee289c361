"""Check that per-user and per-video tables are never broadcast, which would use driver memory."""

import re

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tallymap import storage
from tallymap.jobs import output, videos
from tests.support import get_executed_plan


def get_broadcast_join_keys(df):
    return re.findall(r"BroadcastHashJoin \[(user_id|video_id)", get_executed_plan(df))


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the user and video broadcast join keys in the plan of each table written."""
    join_keys, write_table = [], storage.write_table

    def write_table_spy(df, path):
        join_keys.extend(get_broadcast_join_keys(df))
        return write_table(df, path)

    for module in (storage, output):
        monkeypatch.setattr(module, "write_table", write_table_spy)
    return join_keys


def test_recommendation_job_does_not_broadcast_video_tables(
    spark, awkward_dir, tmp_path, broadcasts
):
    table_names = ("video_counts", "video_features")
    for name in table_names:
        pyarrow.csv.write_csv(
            pq.read_table(f"{awkward_dir}/{name}.parquet"), tmp_path / name
        )
    videos.recommend_videos(
        spark, *(f"{tmp_path}/{name}" for name in (*table_names, "out"))
    )
    assert broadcasts == []
