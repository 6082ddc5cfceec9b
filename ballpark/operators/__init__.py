"""Generic DataFrame operators used by the baseball jobs. Each takes column
names, so it works on any table."""

from ballpark.operators.latest import latest_per_key, top_k_per_group
from ballpark.operators.scaling import apply_zscore, group_minmax, population_stats, zscore

__all__ = ["apply_zscore", "group_minmax", "latest_per_key", "population_stats",
            "top_k_per_group", "zscore"]
