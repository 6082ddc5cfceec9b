"""The keyed upsert rewrites only the years it touches. Rows are made up for the tests."""

import datetime
import pathlib

import pytest

from ballpark.plans import loading
from ballpark.sources.schemas import TEAM_GAMES
from conftest import assert_same_rows, duck_for


def batch(spark, *rows):
    """Rows of (gid, team, runs, day of arrival)."""
    made = [{"gid": gid, "team": team, "b_r": runs, "loaded_at": datetime.datetime(2015, 1, day)} for gid, team, runs, day in rows]
    return spark.createDataFrame([tuple(row.get(f.name) for f in TEAM_GAMES) for row in made], TEAM_GAMES)


def state(spark, root):
    return sorted((r.gid, r.team, r.b_r) for r in loading.read_current(spark, root).collect())


def test_other_years_keep_their_files(spark, tmp_path):
    root = str(tmp_path)
    assert loading.read_current(spark, root) is None
    first = batch(spark, ("BOS201404010", "BOS", 1, 2), ("BOS201504010", "BOS", 2, 2), ("bad", "BOS", 9, 2))
    assert loading.upsert(spark, root, first) == ["2014", "2015", "none"]
    assert loading.upsert(spark, root, batch(spark, ("BOS201504010", "BOS", 3, 3), ("BOS201504010", "BOS", 4, 1))) == ["2015"]
    assert loading.current_versions(spark, root) == {"2014": 0, "2015": 1, "none": 0}
    expected = [("BOS201404010", "BOS", 1), ("BOS201504010", "BOS", 3), ("bad", "BOS", 9)]
    assert state(spark, root) == expected
    loading.upsert(spark, root, first)  # an old batch again changes nothing
    assert loading.upsert(spark, root, first.limit(0)) == []
    assert state(spark, root) == expected


def test_a_merge_stopped_before_its_commit_is_not_seen(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    loading.upsert(spark, root, batch(spark, ("BOS201404010", "BOS", 1, 2)))
    later = batch(spark, ("BOS201404010", "BOS", 5, 3))
    with monkeypatch.context() as patch:
        patch.setattr(loading, "_COMMIT_SCHEMA", "not a schema (")
        patch.setattr(loading, "current_versions", lambda *_: {"2014": 0})
        with pytest.raises(Exception):
            loading.upsert(spark, root, later)
    assert pathlib.Path(root, "v000001").exists() and state(spark, root) == [("BOS201404010", "BOS", 1)]
    loading.upsert(spark, root, later)
    assert state(spark, root) == [("BOS201404010", "BOS", 5)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_second_run_continues_the_table(spark, tmp_path, folder, request):
    path = request.getfixturevalue(folder)
    for _ in range(2):
        assert_same_rows(loading.game_log_upsert_job(spark, path, str(tmp_path)), duck_for(path), loading.GAME_LOG_UPSERT_SQL)
