"""Declared schemas of the input tables. Readers bind columns by name against
these, so files whose columns differ in order or presence still load right."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _longs(*names):
    return [(n, L) for n in names]


STINT_KEYS = [("playerID", S), ("yearID", I), ("stint", I), ("teamID", S), ("lgID", S)]

PEOPLE = _struct(("playerID", S), ("retroID", S), ("nameFirst", S), ("nameLast", S),
                 ("birthYear", I), ("birthCountry", S), ("bats", S), ("throws", S),
                 ("debut", DT), ("finalGame", DT))

BATTING = _struct(*STINT_KEYS, *_longs("G", "AB", "R", "H", "doubles", "triples", "HR",
                                       "RBI", "SB", "CS", "BB", "SO", "IBB", "HBP", "SH",
                                       "SF", "GIDP"))

PITCHING = _struct(*STINT_KEYS, *_longs("W", "L", "G", "GS", "CG", "SHO", "SV", "IPouts",
                                        "H", "ER", "HR", "BB", "SO"),
                   ("BAOpp", D), ("ERA", D),
                   *_longs("IBB", "WP", "HBP", "BK", "BFP", "GF", "R", "SH", "SF", "GIDP"))

FIELDING = _struct(*STINT_KEYS, ("POS", S),
                   *_longs("G", "GS", "InnOuts", "PO", "A", "E", "DP", "PB", "WP", "SB",
                           "CS"),
                   ("ZR", D))

APPEARANCES = _struct(("yearID", I), ("teamID", S), ("lgID", S), ("playerID", S),
                      *_longs("G_all", "GS", "G_batting", "G_defense", "G_p", "G_dh",
                              "G_ph", "G_pr"))

TEAM_GAMES = _struct(("gid", S), ("team", S), ("vishome", S), ("opp", S), ("site", S),
                     ("gametype", S),
                     *_longs("b_pa", "b_ab", "b_r", "b_h", "b_d", "b_t", "b_hr", "b_rbi",
                             "b_w", "b_k", "b_lob", "d_e"),
                     ("source_year", I), ("loaded_at", TS), ("notes", S))

GAME_INFO = _struct(("gid", S), ("site", S), ("starttime", TS), ("daynight", S),
                    ("attendance", L), ("temp", D), ("winddir", S), ("windspeed", D),
                    ("wind", S), ("humidity", D), ("sky", S), ("precip", S),
                    ("umphome", S), ("loaded_at", TS))

TEAMS = _struct(("yearID", I), ("lgID", S), ("teamID", S), ("franchID", S), ("divID", S),
                ("name", S), ("park", S))

ROSTER = _struct(("id", S), ("last", S), ("first", S), ("bat", S), ("throw", S),
                 ("team", S), ("g", L))

# The published schedule is text; validation parses it.
SCHEDULE = _struct(("date", S), ("homeTeam", S), ("awayTeam", S))

SCHEMAS = {
    "people": PEOPLE, "batting": BATTING, "pitching": PITCHING, "fielding": FIELDING,
    "appearances": APPEARANCES, "team_games": TEAM_GAMES, "game_info": GAME_INFO,
    "teams": TEAMS, "roster": ROSTER, "schedule": SCHEDULE,
}

# Batting count columns in table order, after the keys.
BATTING_COUNTS = [f.name for f in BATTING.fields[len(STINT_KEYS):]]
PITCHING_COUNTS = [f.name for f in PITCHING.fields[len(STINT_KEYS):]
                   if f.dataType == L]
FIELDING_COUNTS = [f.name for f in FIELDING.fields if f.dataType == L]
