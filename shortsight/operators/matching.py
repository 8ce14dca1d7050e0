"""Prioritised matching of rows to candidates on OR-ed equality rules.

An OR of equalities in a join condition plans as a nested-loop join. Here each
priority becomes one equi-join on a (rule, key) pair, and the candidate side is
first reduced to its best row per (rule, key). The distinct keys of the rows are
matched, not the rows, which then find their match in a single join however many
priorities there are. Its other side is unique on the join key: no fan-out, and a
hot key on the row side is a plain skewed partition that adaptive execution splits.
Rows that no rule applies to, or whose keys are NULL, carry a hash of the row in
their key, so they neither match nor pile up in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortsight.operators.dedup import latest_per_key


@dataclass(frozen=True)
class MatchRule:
    """Rows meeting ``applies`` match candidates whose ``candidate_key`` equals the
    row's ``row_key``. Rules of one priority must not overlap on a row."""

    priority: int
    applies: Column
    row_key: str
    candidate_key: str


def best_match(rows: DataFrame, candidates: DataFrame, rules: Sequence[MatchRule],
               recency: Sequence[Column], payload: Sequence[str],
               order_cols: Sequence[str] = (), out: str = "match",
               priority_out: str = "match_priority",
               spread_cols: Sequence[str] | None = None,
               keys_from: DataFrame | None = None) -> DataFrame:
    """Adds struct ``out`` (the winning candidate's ``payload``) and its priority.

    Lower priority wins; within a priority candidates are ranked by ``recency``,
    an ordering over ``payload`` and ``order_cols``. Unmatched rows keep NULLs.
    NULL keys match nothing. ``spread_cols`` (a row key, by default every column)
    spreads rows without a usable key over the partitions. ``keys_from`` may name a
    cheaper source of the rows' match keys; keys that no row has do no harm.
    """
    carried = list(dict.fromkeys([*payload, *order_cols]))
    by_priority = {p: [r for r in rules if r.priority == p] for p in sorted({r.priority for r in rules})}
    pairs, usable = [], F.lit(False)
    for p, prules in by_priority.items():
        tag, key = F.lit(None).cast("int"), F.lit(None).cast("string")
        for i, r in reversed(list(enumerate(prules))):
            tag = F.when(r.applies, F.lit(i)).otherwise(tag)
            key = F.when(r.applies, F.col(r.row_key).cast("string")).otherwise(key)
        pairs += [F.when(key.isNotNull(), tag).alias(f"_rule{p}"), key.alias(f"_key{p}")]
        usable = usable | key.isNotNull()
    spread = F.xxhash64(*[F.col(c) for c in (spread_cols or rows.columns)])

    found = (rows if keys_from is None else keys_from).where(usable).select(*pairs).distinct()
    names = found.columns
    for p, prules in by_priority.items():
        side = None
        for i, r in enumerate(prules):
            proj = (candidates.where(F.col(r.candidate_key).isNotNull())
                              .select(F.lit(i).alias(f"_rule{p}"),
                                      F.col(r.candidate_key).cast("string").alias(f"_key{p}"), *carried))
            side = proj if side is None else side.unionByName(proj)
        best = latest_per_key(side, [f"_rule{p}", f"_key{p}"], [*recency], tiebreak=False)
        best = best.select(f"_rule{p}", f"_key{p}", F.struct(*payload).alias(f"_m{p}"))
        found = found.join(best, [f"_rule{p}", f"_key{p}"], "left")
    prio = F.coalesce(*[F.when(F.col(f"_m{p}").isNotNull(), F.lit(p)) for p in by_priority])
    found = found.select(F.struct(*names, F.lit(None).cast("long").alias("_spread")).alias("_match"),
                         F.coalesce(*[F.col(f"_m{p}") for p in by_priority]).alias(out),
                         prio.cast("int").alias(priority_out)).where(F.col(out).isNotNull())
    own = F.struct(*pairs, F.when(~usable, spread).alias("_spread"))
    return rows.withColumn("_match", own).join(found, "_match", "left").drop("_match")
