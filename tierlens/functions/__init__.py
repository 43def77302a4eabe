"""Column and DataFrame helpers shared by the operators."""

from tierlens.functions.exact import pct, ratio, round_scaled_double, units
from tierlens.functions.joins import attach_groups, attach_totals
from tierlens.functions.ranking import (
    SortKey,
    asc,
    dense_rank_global,
    desc,
    global_rank,
    running_totals,
)

__all__ = [
    "SortKey",
    "asc",
    "attach_groups",
    "attach_totals",
    "dense_rank_global",
    "desc",
    "global_rank",
    "pct",
    "ratio",
    "round_scaled_double",
    "running_totals",
    "units",
]
