"""Player-season statistics: batting, pitching and fielding totals with
unweighted mean stint rates, and the combined player-season table.

Season rates are plain means of per-stint (or per-row) ratios, not ratios of
sums. Null counts are 0. Repeated input rows count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.functions import full_name, nonneg, ratio_or_null, safe_div
from ballpark.sources import Tables

KEYS = ["playerID", "yearID"]


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def batting_stint_rates(batting: DataFrame) -> DataFrame:
    """Per stint, nulls as 0: singles (clipped at 0), AVG, OBP, SLG, OPS;
    a zero divisor gives 0."""
    h, ab, bb, hbp, sf = _z("H"), _z("AB"), _z("BB"), _z("HBP"), _z("SF")
    d, t, hr = _z("doubles"), _z("triples"), _z("HR")
    singles = nonneg(h - d - t - hr)
    obp = safe_div(h + bb + hbp, ab + bb + hbp + sf)
    slg = safe_div(singles + 2 * d + 3 * t + 4 * hr, ab)
    return batting.select(
        *KEYS, "teamID", _z("G").alias("G"), ab.alias("AB"), h.alias("H"), hr.alias("HR"),
        _z("RBI").alias("RBI"), bb.alias("BB"), _z("SO").alias("SO"), hbp.alias("HBP"),
        sf.alias("SF"), safe_div(h, ab).alias("AVG"), obp.alias("OBP"), slg.alias("SLG"),
        (obp + slg).alias("OPS"))


def pitching_stint_rates(pitching: DataFrame) -> DataFrame:
    """Per stint, nulls as 0: ERA is the reported value unless null or 0, else
    9*ER/IP; WHIP = (BB+H)/IP; both null without outs."""
    outs = _z("IPouts")
    ip = outs / F.lit(3.0)
    era = F.when(outs > 0, F.coalesce(F.nullif(F.col("ERA"), F.lit(0.0)),
                                      F.lit(9.0) * _z("ER") / ip))
    return pitching.select(
        *KEYS, "teamID", outs.alias("IPouts"), _z("SO").alias("SO"), _z("BB").alias("BB"),
        _z("H").alias("H"), _z("ER").alias("ER"), _z("R").alias("R"), _z("W").alias("W"),
        _z("L").alias("L"), _z("SV").alias("SV"), era.alias("ERA"),
        ratio_or_null(_z("BB") + _z("H"), outs / F.lit(3.0)).alias("WHIP"))


def fielding_row_rates(fielding: DataFrame) -> DataFrame:
    """Per row, nulls as 0: FPCT = (PO+A)/TC with TC = PO+A+E, RF = (PO+A)/G;
    null for a zero divisor."""
    po, a, e, g = _z("PO"), _z("A"), _z("E"), _z("G")
    return fielding.select(*KEYS, "teamID", po.alias("PO"), a.alias("A"), e.alias("E"),
                           g.alias("G"), ratio_or_null(po + a, po + a + e).alias("FPCT"),
                           ratio_or_null(po + a, g).alias("RF"))


def batting_season(batting: DataFrame) -> DataFrame:
    r = batting_stint_rates(batting)
    sums = ["G", "AB", "H", "HR", "RBI", "BB", "SO", "HBP", "SF"]
    return r.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("stints"),
                                *[F.sum(c).alias(c) for c in sums],
                                *[F.avg(c).alias(c) for c in ["AVG", "OBP", "SLG", "OPS"]])


def pitching_season(pitching: DataFrame) -> DataFrame:
    r = pitching_stint_rates(pitching)
    sums = ["SO", "BB", "H", "ER", "R", "W", "L", "SV"]
    return r.groupBy(*KEYS).agg((F.sum("IPouts") / F.lit(3.0)).alias("IP"),
                                *[F.sum(c).alias(c) for c in sums],
                                F.avg("ERA").alias("ERA"), F.avg("WHIP").alias("WHIP"))


def fielding_season(fielding: DataFrame) -> DataFrame:
    r = fielding_row_rates(fielding)
    return r.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ["PO", "A", "E", "G"]],
                                F.avg("FPCT").alias("FPCT"), F.avg("RF").alias("RF"))


BAT_OUT = ["AB", "H", "HR", "RBI", "BB", "SO", "HBP", "SF", "bat_G"]
PIT_SUMS = ["pit_SO", "pit_BB", "pit_H", "ER", "pit_R", "W", "L", "SV"]
FLD_SUMS = ["PO", "A", "E", "fld_G"]


def player_season(people: DataFrame, batting: DataFrame, pitching: DataFrame,
                  fielding: DataFrame) -> DataFrame:
    """One row per player-season in any role, with the player's name.

    The three role tables are stacked under role-prefixed names and grouped
    once by (playerID, yearID): a single shuffle with map-side partial
    aggregation, instead of three aggregates and two full outer joins. Roles a
    player lacks give 0; a present role whose rate is null everywhere stays
    null.
    """
    b = batting_stint_rates(batting).select(
        *KEYS, F.lit(1).alias("_bat"), *[F.col(c).alias(f"b_{c}") for c in
                                         ["AB", "H", "HR", "RBI", "BB", "SO", "HBP", "SF", "G",
                                          "AVG", "OBP", "SLG", "OPS"]])
    p = pitching_stint_rates(pitching).select(
        *KEYS, F.lit(1).alias("_pit"), *[F.col(c).alias(f"p_{c}") for c in
                                         ["IPouts", "SO", "BB", "H", "ER", "R", "W", "L", "SV",
                                          "ERA", "WHIP"]])
    f = fielding_row_rates(fielding).select(
        *KEYS, F.lit(1).alias("_fld"), *[F.col(c).alias(f"f_{c}") for c in
                                         ["PO", "A", "E", "G", "FPCT", "RF"]])
    stacked = (b.unionByName(p, allowMissingColumns=True)
                .unionByName(f, allowMissingColumns=True))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    def mean_or_zero(c):
        return F.coalesce(F.avg(c), F.lit(0.0))

    def role_mean(flag, c):
        return F.when(F.max(flag).isNull(), F.lit(0.0)).otherwise(F.avg(c))

    agg = stacked.groupBy(*KEYS).agg(
        total("b_AB").alias("AB"), total("b_H").alias("H"), total("b_HR").alias("HR"),
        total("b_RBI").alias("RBI"), total("b_BB").alias("BB"), total("b_SO").alias("SO"),
        total("b_HBP").alias("HBP"), total("b_SF").alias("SF"), total("b_G").alias("bat_G"),
        mean_or_zero("b_AVG").alias("AVG"), mean_or_zero("b_OBP").alias("OBP"),
        mean_or_zero("b_SLG").alias("SLG"), mean_or_zero("b_OPS").alias("OPS"),
        (total("p_IPouts") / F.lit(3.0)).alias("IP"),
        total("p_SO").alias("pit_SO"), total("p_BB").alias("pit_BB"),
        total("p_H").alias("pit_H"), total("p_ER").alias("ER"), total("p_R").alias("pit_R"),
        total("p_W").alias("W"), total("p_L").alias("L"), total("p_SV").alias("SV"),
        role_mean("_pit", "p_ERA").alias("ERA"), role_mean("_pit", "p_WHIP").alias("WHIP"),
        total("f_PO").alias("PO"), total("f_A").alias("A"), total("f_E").alias("E"),
        total("f_G").alias("fld_G"),
        role_mean("_fld", "f_FPCT").alias("FPCT"), role_mean("_fld", "f_RF").alias("RF"))
    names = people.select("playerID", full_name().alias("playerName"))
    out = agg.join(names, "playerID", "left")
    return out.select(*KEYS, F.coalesce("playerName", F.lit("")).alias("playerName"),
                      *[c for c in agg.columns if c not in KEYS])


# Jobs -------------------------------------------------------------------------

def batting_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting_season(Tables(spark, data_dir).batting)


def pitching_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching_season(Tables(spark, data_dir).pitching)


def fielding_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fielding_season(Tables(spark, data_dir).fielding)


def player_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return player_season(t.people, t.batting, t.pitching, t.fielding)


# Reference SQL (DuckDB) ----------------------------------------------------------

_BAT_RATES = """
  SELECT playerID, yearID, teamID,
         coalesce(G, 0) AS G, coalesce(AB, 0) AS AB, coalesce(H, 0) AS H,
         coalesce(HR, 0) AS HR, coalesce(RBI, 0) AS RBI, coalesce(BB, 0) AS BB,
         coalesce(SO, 0) AS SO, coalesce(HBP, 0) AS HBP, coalesce(SF, 0) AS SF,
         coalesce(doubles, 0) AS d2, coalesce(triples, 0) AS d3
  FROM batting"""

_BAT_STINTS = f"""
  SELECT *, CASE WHEN AB = 0 THEN 0.0 ELSE H::DOUBLE / AB END AS AVG,
         CASE WHEN AB + BB + HBP + SF = 0 THEN 0.0
              ELSE (H + BB + HBP)::DOUBLE / (AB + BB + HBP + SF) END AS OBP,
         CASE WHEN AB = 0 THEN 0.0
              ELSE (greatest(H - d2 - d3 - HR, 0) + 2 * d2 + 3 * d3 + 4 * HR)::DOUBLE / AB
         END AS SLG
  FROM ({_BAT_RATES})"""

BATTING_SEASON_SQL = f"""
SELECT playerID, yearID, count(*)::BIGINT AS stints, sum(G)::BIGINT AS G,
       sum(AB)::BIGINT AS AB, sum(H)::BIGINT AS H, sum(HR)::BIGINT AS HR,
       sum(RBI)::BIGINT AS RBI, sum(BB)::BIGINT AS BB, sum(SO)::BIGINT AS SO,
       sum(HBP)::BIGINT AS HBP, sum(SF)::BIGINT AS SF, avg(AVG) AS AVG, avg(OBP) AS OBP,
       avg(SLG) AS SLG, avg(OBP + SLG) AS OPS
FROM ({_BAT_STINTS}) GROUP BY playerID, yearID
"""

_PIT_STINTS = """
  SELECT playerID, yearID, coalesce(IPouts, 0) AS IPouts, coalesce(SO, 0) AS SO,
         coalesce(BB, 0) AS BB, coalesce(H, 0) AS H, coalesce(ER, 0) AS ER,
         coalesce(R, 0) AS R, coalesce(W, 0) AS W, coalesce(L, 0) AS L, coalesce(SV, 0) AS SV,
         CASE WHEN coalesce(IPouts, 0) > 0
              THEN coalesce(nullif(ERA, 0.0), 9.0 * coalesce(ER, 0) / (IPouts / 3.0)) END AS ERA,
         CASE WHEN coalesce(IPouts, 0) > 0
              THEN (coalesce(BB, 0) + coalesce(H, 0)) / (IPouts / 3.0) END AS WHIP
  FROM pitching"""

PITCHING_SEASON_SQL = f"""
SELECT playerID, yearID, sum(IPouts) / 3.0 AS IP, sum(SO)::BIGINT AS SO,
       sum(BB)::BIGINT AS BB, sum(H)::BIGINT AS H, sum(ER)::BIGINT AS ER,
       sum(R)::BIGINT AS R, sum(W)::BIGINT AS W, sum(L)::BIGINT AS L, sum(SV)::BIGINT AS SV,
       avg(ERA) AS ERA, avg(WHIP) AS WHIP
FROM ({_PIT_STINTS}) GROUP BY playerID, yearID
"""

_FLD_ROWS = """
  SELECT playerID, yearID, coalesce(PO, 0) AS PO, coalesce(A, 0) AS A, coalesce(E, 0) AS E,
         coalesce(G, 0) AS G,
         CASE WHEN coalesce(PO, 0) + coalesce(A, 0) + coalesce(E, 0) > 0
              THEN (coalesce(PO, 0) + coalesce(A, 0))::DOUBLE
                   / (coalesce(PO, 0) + coalesce(A, 0) + coalesce(E, 0)) END AS FPCT,
         CASE WHEN coalesce(G, 0) > 0
              THEN (coalesce(PO, 0) + coalesce(A, 0))::DOUBLE / G END AS RF
  FROM fielding"""

FIELDING_SEASON_SQL = f"""
SELECT playerID, yearID, sum(PO)::BIGINT AS PO, sum(A)::BIGINT AS A, sum(E)::BIGINT AS E,
       sum(G)::BIGINT AS G, avg(FPCT) AS FPCT, avg(RF) AS RF
FROM ({_FLD_ROWS}) GROUP BY playerID, yearID
"""

PLAYER_SEASON_SQL = f"""
WITH b AS ({BATTING_SEASON_SQL}), p AS ({PITCHING_SEASON_SQL}), f AS ({FIELDING_SEASON_SQL}),
k AS (SELECT playerID, yearID FROM b UNION SELECT playerID, yearID FROM p
      UNION SELECT playerID, yearID FROM f)
SELECT k.playerID, k.yearID,
       coalesce(concat_ws(' ', trim(pe.nameFirst), trim(pe.nameLast)), '') AS playerName,
       coalesce(b.AB, 0)::BIGINT AS AB, coalesce(b.H, 0)::BIGINT AS H,
       coalesce(b.HR, 0)::BIGINT AS HR, coalesce(b.RBI, 0)::BIGINT AS RBI,
       coalesce(b.BB, 0)::BIGINT AS BB, coalesce(b.SO, 0)::BIGINT AS SO,
       coalesce(b.HBP, 0)::BIGINT AS HBP, coalesce(b.SF, 0)::BIGINT AS SF,
       coalesce(b.G, 0)::BIGINT AS bat_G, coalesce(b.AVG, 0.0) AS AVG,
       coalesce(b.OBP, 0.0) AS OBP, coalesce(b.SLG, 0.0) AS SLG, coalesce(b.OPS, 0.0) AS OPS,
       coalesce(p.IP, 0.0) AS IP, coalesce(p.SO, 0)::BIGINT AS pit_SO,
       coalesce(p.BB, 0)::BIGINT AS pit_BB, coalesce(p.H, 0)::BIGINT AS pit_H,
       coalesce(p.ER, 0)::BIGINT AS ER, coalesce(p.R, 0)::BIGINT AS pit_R,
       coalesce(p.W, 0)::BIGINT AS W, coalesce(p.L, 0)::BIGINT AS L,
       coalesce(p.SV, 0)::BIGINT AS SV,
       CASE WHEN p.playerID IS NULL THEN 0.0 ELSE p.ERA END AS ERA,
       CASE WHEN p.playerID IS NULL THEN 0.0 ELSE p.WHIP END AS WHIP,
       coalesce(f.PO, 0)::BIGINT AS PO, coalesce(f.A, 0)::BIGINT AS A,
       coalesce(f.E, 0)::BIGINT AS E, coalesce(f.G, 0)::BIGINT AS fld_G,
       CASE WHEN f.playerID IS NULL THEN 0.0 ELSE f.FPCT END AS FPCT,
       CASE WHEN f.playerID IS NULL THEN 0.0 ELSE f.RF END AS RF
FROM k LEFT JOIN b USING (playerID, yearID) LEFT JOIN p USING (playerID, yearID)
LEFT JOIN f USING (playerID, yearID) LEFT JOIN people pe ON pe.playerID = k.playerID
"""
