"""Mix sources to target amounts, in an order that follows each source's weight over time.

Every source has a weight schedule over the training run. Its integral, against
the words at hand, gives the source's target; running through the source's
documents until the target is met, repeating them where it exceeds their size,
gives each document its place in the source's demand. The place is turned into
a time by inverting the integral of the schedule, and documents are sorted by
time, so at any moment the mix follows the weights of that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.ranks import with_running_totals
from contrail.llm.scratch import Scratch

#: Most times that a document is used.
MOST_PASSES = 3
#: Documents that may be swapped in or out of a source's last pass to meet its target.
SWAPS = 3
#: Weight at the start and the end of training of the first, second and third source, and so on.
#: Lightly weighted sources fade out, heavily weighted ones come in.
RAMPS = ((1.5, 0.5), (2.0, 2.0), (1.5, 4.5))


def word_count(text: Column) -> Column:
    """Words of ``text``, split at spaces and ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Share all words by weight; no source gets over ``MOST_PASSES`` times its size.

    What a full source leaves over goes to the others by weight, until none is
    above its limit.
    """
    left, open_sources, out = float(sum(sizes.values())), dict(weights), {}
    while open_sources:
        unit = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if w * unit > MOST_PASSES * sizes[s]]
        for s in full or list(open_sources):
            out[s] = float(MOST_PASSES * sizes[s]) if full else open_sources[s] * unit
            left -= out[s]
            del open_sources[s]
    return out


def _time(share: Column, start: Column, end: Column) -> Column:
    """When a weight that moves evenly from ``start`` to ``end`` has given ``share`` of its integral."""
    return share * (start + end) / (start + F.sqrt(start * start + (end - start) * (start + end) * share))


def mix_sources(docs: DataFrame, ramps: tuple[tuple[float, float], ...] = RAMPS, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Plan a curriculum over ``docs``: one row per document, with its uses and their times.

    Returns ``doc_id, digest, size, source_size, target, uses, taken, times``.
    Sources are ordered by name (code points, null last) and take the ramps of
    ``ramps`` in turn, from the start when there are more sources. A source's
    documents are used whole, in a fixed random order; in its last, partial
    pass a few are swapped so that the words taken come as near to the target
    as whole documents allow. ``times`` has a number in [0, 1) per use.

    The sources of a mix are those of a configuration, so their sizes and
    weights, a few numbers each, are held on the driver; documents never are.

    Defined cases: a null text has size 0; a wordless document is used as often
    as its place in the order says and takes no words; a null source is a
    source; rows that repeat an id are planned each, and equal rows alike;
    an empty table gives no rows; other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "curriculum")
    digest = F.xxhash64(text_col)
    rows = scratch.save(docs.select(
        F.col(id_col).alias("doc_id"), digest.alias("digest"), F.struct(F.col(source_col).alias("name")).alias("source"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(F.lit(17), id_col, digest).alias("order")))
    sizes = {r["source"]["name"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    ramp = {s: ramps[i % len(ramps)] for i, s in enumerate(names)}
    target = targets(sizes, {s: sum(ramp[s]) / 2 for s in names})
    plan = [((s,), sizes[s], target[s], int(target[s] // sizes[s]) if sizes[s] else 0, *map(float, ramp[s]))
            for s in names]
    kinds = "source struct<name:string>, source_size long, target double, passes int, from_weight double, to_weight double"
    plans = F.broadcast(docs.sparkSession.createDataFrame(plan, kinds))
    placed = scratch.save(
        with_running_totals(rows, "source", "order", {"before": F.col("size")}).join(plans, "source")
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("again", F.col("before") + F.col("size") / 2 < F.col("rest")))
    swapped: list[int] = []
    for _ in range(SWAPS):
        again = F.col("again") != F.col("order").isin(swapped) if swapped else F.col("again")
        gap = (placed.withColumn("again", again).groupBy("source")
               .agg((F.first("rest") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))).alias("gap")))
        gaps = F.broadcast(docs.sparkSession.createDataFrame(gap.collect(), gap.schema))
        gain = F.abs("gap") - F.abs(F.abs("gap") - F.col("size"))
        best = (placed.withColumn("again", again).join(gaps, "source")
                .where((F.col("again") == (F.col("gap") < 0)) & (gain > 0) & (F.col("rest") > 0))
                .groupBy("source").agg(F.max(F.struct(gain, "order")).alias("best")).select("best.order").collect())
        if not best:
            break
        swapped = sorted(set(swapped) ^ {r["order"] for r in best})
    again = F.col("again") != F.col("order").isin(swapped) if swapped else F.col("again")
    uses = (F.col("passes") + again.cast("int")).cast("int")
    middle = F.col("before") + F.col("size") / 2
    times = F.transform(F.sequence(F.lit(0), F.col("uses") - 1), lambda k: F.coalesce(_time(
        F.least(F.try_divide(middle + k * F.col("source_size"), F.col("target")), F.lit(1 - 1e-9)),
        F.col("from_weight"), F.col("to_weight")), F.lit(0.0)))
    return placed.withColumn("uses", uses).select(
        "doc_id", "digest", "size", "source_size", "target", "uses", (F.col("uses") * F.col("size")).alias("taken"),
        F.when(F.col("uses") > 0, times).otherwise(F.array().cast("array<double>")).alias("times"))


def in_training_order(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as ``plan`` mixes them: a row per use, range-sorted by time.

    Documents without a use go. All columns keep their names and order.
    """
    uses = (plan.where("uses > 0").groupBy(F.col("doc_id").alias("_plan_id"), F.col("digest").alias("_plan_digest"))
            .agg(F.first("times").alias("_times")))
    used = docs.join(uses, F.col(id_col).eqNullSafe(F.col("_plan_id"))
                     & (F.xxhash64(text_col) == F.col("_plan_digest")))
    return (used.withColumn("_time", F.explode("_times")).repartitionByRange("_time", id_col)
            .sortWithinPartitions("_time", id_col).select(*docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted curriculum over all sources takes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("digest")
