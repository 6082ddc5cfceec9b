"""ballpark: baseball season analytics as Spark DataFrame jobs.

Season statistics and game logs become player value (WAR), season and career
rankings, team profiles and clusters, rolling team form, home-win models and a
next-season forecast. Every job is a composition of DataFrame operators that
Catalyst plans; fitted steps are MLlib stages.

Layout:
  sources    typed readers and writers, bound by column name
  functions  scalar Column expressions (safe ratios, dates from game ids, names)
  operators  generic, skew-aware DataFrame operators (prefix sums, trailing
             means, within-group rank, group scaling, latest row per key, top-k)
  plans      the baseball jobs built from those operators
  streaming  Structured Streaming ingestion of the game log
"""

__version__ = "0.1.0"
