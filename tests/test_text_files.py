"""Import of season files. All files are made up for the tests."""

import datetime
import logging

import pytest

from ballpark.plans.teams import usage_weights
from ballpark.sources import Tables
from ballpark.sources.text_files import NoGameLogFileError, column_totals, import_season_files


def write(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name.lstrip('_')}.csv").write_text(text, encoding="utf-8", newline="")


PLAYERS = {
    "People": 'playerID,nameFirst,nameLast,debut\na1,"Zoë ""Z""","O\'Neil, \nJr. ",2014-04-01\na2,NA,,\n',
    "Batting": "playerID,yearID,stint,teamID,G,2B,3B,AB\na1,2014,1,BOS,10,3,1,30.0\na1,2014,1,BOS,10,3,1,30.0\n",
    "pitching": "yearID,playerID,stint,teamID,IPOuts,ERA\n2014,a2,1,BOS,27,NaN\n",
    "FIELDING": "playerID,yearID,stint,teamID,POS,G\na1,2014,1,BOS,1B,10\n"}


def test_files_are_bound_by_their_own_headers(spark, tmp_path, caplog):
    write(tmp_path / "in", **PLAYERS,
          _2014teamstats="gid,team,b_r,source_year,loaded_at\nBOS201404010,BOS,5,2014,2014-04-01 20:00:00.123456\n",
          _2016teamstats='b_r,notes,team,gid,source_year\r\n7," a ""b"", c\r\nd ",NYA,NYA201604010,2016\r\n',
          Appearances="playerID,yearID,teamID,G_batting,G\na1,2014,BOS,9,12\n")
    with caplog.at_level(logging.WARNING):
        for _ in range(2):  # the second run replaces the tables of the first
            tables = import_season_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), 2014, 2016)
    assert "team_games: no file for season 2015" in caplog.text
    assert "2016" not in "".join(m for m in caplog.messages if m.startswith("team_games"))
    assert set(tables) == {"people", "batting", "pitching", "fielding", "appearances", "team_games"}
    people = {row.playerID: row for row in tables["people"].collect()}
    assert people["a1"].nameFirst == 'Zoë "Z"' and people["a1"].nameLast == "O'Neil, \nJr. "
    assert people["a1"].debut == datetime.date(2014, 4, 1)
    assert (people["a2"].nameFirst, people["a2"].nameLast, people["a2"].debut) == ("NA", None, None)
    games = {row.team: row for row in tables["team_games"].collect()}
    assert (games["BOS"].b_r, games["BOS"].notes, games["BOS"].loaded_at.microsecond) == (5, None, 123456)
    assert (games["NYA"].b_r, games["NYA"].source_year, games["NYA"].gid) == (7, 2016, "NYA201604010")
    assert games["NYA"].notes.replace("\r\n", "\n") == ' a "b", c\nd '
    totals = {(r.table_name, r.column_name): (r.rows, r.filled, r.total) for r in column_totals(tables).collect()}
    assert totals["batting", "doubles"] == (2, 2, 6) and totals["batting", "AB"] == (2, 2, 60)
    assert totals["pitching", "IPouts"] == (1, 1, 27) and totals["pitching", "ERA"] == (1, 0, None)
    assert totals["people", "debut"] == (2, 1, None) and totals["people", "nameLast"] == (2, 1, 13)
    assert totals["appearances", "G_all"] == (1, 1, 9)
    t = Tables(spark, str(tmp_path / "out"))
    assert usage_weights(t.batting, t.fielding, t.appearances).count() == 1
    assert t.optional("game_info") is None


def test_a_folder_without_a_game_log_fails(spark, tmp_path):
    write(tmp_path / "in", **PLAYERS)
    with pytest.raises(NoGameLogFileError):
        import_season_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
