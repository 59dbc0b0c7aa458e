"""Interleaving sources so that every prefix holds them in their target shares.

Each source is cut into blocks of documents.  With a target share w, its k-th
block (from 0) is released at slot floor(k / w) and due by slot
ceil((k + 1) / w).  Filling each slot with the released block that is due first
meets all deadlines, which keeps every source within one block of its share at
any point (proportionate-fair scheduling).

Shares are fractions of a fixed period, so the slots of one period are planned
once and repeat.  When a source has no blocks left, the others go on in their
shares of the rest, with a new period: a phase.  Only counts by source reach
the driver.  Documents are numbered within their source by a distributed sort
in random order, and find their slot by arithmetic, so no source, however
large, meets in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import read_documents
from marketlens.operators.ranking import with_global_rank

PERIOD = 1000
BLOCK_DOCS = 16
#: Without given weights a source's share goes with its size to this power, which lifts small sources.
SIZE_POWER = 0.7
PLAN = (
    "__source string, __first_doc long, __phases array<struct<"
    "phase:int,first_block:long,first_slot:long,period:int,slots:array<int>>>"
)


def quotas(weights: Mapping, period: int) -> dict:
    """Blocks of each source in a period: in proportion to the weights, at least one, summing to the period.

    The period grows to twice the number of sources if it is shorter.
    """
    period = max(period, 2 * len(weights))
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    out = {s: max(1, int(x)) for s, x in exact.items()}
    order = sorted(out, key=lambda s: (out[s] - exact[s], str(s)))
    while (left := period - sum(out.values())) != 0:
        for s in order[:left] if left > 0 else [s for s in reversed(order) if out[s] > 1][:-left]:
            out[s] += 1 if left > 0 else -1
    return out


def slots_of_period(blocks: Mapping) -> dict:
    """Slots of each source in one period, earliest deadline first among released blocks."""
    period = sum(blocks.values())
    coming = sorted(
        (k * period // n, -(-(k + 1) * period // n), str(s), s) for s, n in blocks.items() for k in range(n)
    )
    slots: dict = {s: [] for s in blocks}
    ready: list = []
    at = 0
    for slot in range(period):
        while at < len(coming) and coming[at][0] <= slot:
            heapq.heappush(ready, coming[at][1:])
            at += 1
        slots[heapq.heappop(ready)[2]].append(slot)
    return slots


def plan_phases(blocks: Mapping, weights: Mapping, period: int = PERIOD) -> dict:
    """For each source, its phases as (phase, first block, first slot, period, slots in a period)."""
    used, plan = dict.fromkeys(blocks, 0), {s: [] for s in blocks}
    first_slot, phase = 0, 0
    while active := [s for s in blocks if used[s] < blocks[s]]:
        slots = slots_of_period(quotas({s: weights[s] for s in active}, period))
        length = sum(map(len, slots.values()))

        def runs_out(s) -> int:
            rounds, rest = divmod(blocks[s] - used[s], len(slots[s]))
            return rounds * length + (slots[s][rest] if rest else slots[s][0])

        end = min(map(runs_out, active)) if len(active) > 1 else (blocks[active[0]] - used[active[0]])
        for s in active:
            plan[s].append((phase, used[s], first_slot, length, slots[s]))
            used[s] += end // length * len(slots[s]) + sum(x < end % length for x in slots[s])
        first_slot, phase = first_slot + end, phase + 1
    return plan


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_docs: int = BLOCK_DOCS,
    period: int = PERIOD,
    seed: int = 5,
) -> DataFrame:
    """``docs`` with ``mix_position``, ``mix_slot`` and ``mix_phase``; reading by position gives the mixture.

    Every row stays, exactly once.  Weights are shares of documents, whatever
    their length, and hold until the first source runs out; then the others
    share its place.  ``weights`` holds a positive number for each
    source; a source that it lacks gets the smallest one.  Rows without a source
    form a source of their own.  Positions are distinct; a source's last block
    may be short, which leaves gaps.  An empty table gives an empty result.
    Columns of those three names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_position", "mix_slot", "mix_phase")
    counts = {r[0]: r[1] for r in docs.groupBy(source_col).count().collect()}
    if weights is None:
        weights = {s: n**SIZE_POWER for s, n in counts.items()}
    least = min(weights.values(), default=1.0)
    plan = plan_phases(
        {s: -(-n // block_docs) for s, n in counts.items()}, {s: weights.get(s, least) for s in counts}, period
    )
    # The rank sorts by source, so a source's first document has the rank after all earlier sources.
    rows, first = [], 1
    for source in sorted(counts, key=lambda s: (s is None, (s or "").encode())):
        rows.append((source, first, plan[source]))
        first += counts[source]
    # One row per source, holding its slots of each phase.
    plans = spark.createDataFrame(rows, PLAN)
    ranked = with_global_rank(
        docs.withColumn("__order", F.xxhash64(F.lit(seed), *docs.columns)), [source_col, "__order", id_col], "__rank"
    )
    number = F.col("__rank") - F.col("__first_doc")
    block = F.floor(number / block_docs)
    phase = F.element_at(F.filter("__phases", lambda p: p["first_block"] <= F.col("__block")), -1)
    place = F.col("__block") - F.col("__phase.first_block")
    per_period = F.size("__phase.slots")
    return (
        ranked.join(F.broadcast(plans), ranked[source_col].eqNullSafe(plans["__source"]))
        .withColumn("__block", block)
        .withColumn("__phase", phase)
        .withColumn(
            "mix_slot",
            F.col("__phase.first_slot")
            + F.floor(place / per_period) * F.col("__phase.period")
            + F.get("__phase.slots", (place % per_period).cast("int")),
        )
        .select(
            *[ranked[c] for c in docs.columns],
            (F.col("mix_slot") * block_docs + number % block_docs).alias("mix_position"),
            "mix_slot",
            F.col("__phase.phase").alias("mix_phase"),
        )
    )


def mixed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture that lifts small sources."""
    return mix(read_documents(spark, folder).select("doc_id", "source", "n_chars"))
