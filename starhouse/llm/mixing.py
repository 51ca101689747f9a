"""Interleaves the documents of many sources so that every stretch of the result follows target weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.shared import row_hash

#: Documents of one source that are numbered in one task, about.
BUCKET_ROWS = 20_000

# Earliest deadline first over one round of `width` slots. Block k of a source with `share` blocks a round is released
# at slot k * width / share (rounded down) and due by slot (k + 1) * width / share (rounded up). A source that runs out
# in this round has fewer blocks `left` than its share; the slots that it no longer needs are closed up.
_ROUND = """
aggregate(
  sequence(0L, width - 1),
  named_struct('done', transform(shares, s -> 0L), 'picks', cast(array() as array<bigint>)),
  (state, slot) -> transform(
    array(array_min(transform(
      filter(
        transform(shares, (s, i) -> named_struct('share', s, 'done', state.done[i], 'i', cast(i as bigint))),
        x -> x.done < x.share and x.done * width div x.share <= slot),
      x -> named_struct('due', ((x.done + 1) * width + x.share - 1) div x.share, 'i', x.i)))),
    best -> named_struct(
      'done', transform(state.done, (d, i) -> d + if(i = best.i, 1L, 0L)),
      'picks', if(state.done[best.i] < left[best.i], concat(state.picks, array(best.i)), state.picks)))[0],
  state -> state.picks)
"""


def _schedule(blocks: DataFrame, weight: Column, resolution: int) -> DataFrame:
    """Per source its share of a round, and where its blocks go: (source_key, share, phases).

    `blocks` has a source_key and its number of blocks. A round has about
    `resolution` slots, divided by weight. Rounds are alike until a source runs
    out; that round is of its own kind, and then the others divide the slots.
    So there are at most two phases of equal rounds per source, and each phase
    is scheduled once. All of this is as large as the
    list of sources, whatever the number of documents.
    """
    everything = Window.partitionBy(F.lit(1))
    shares = blocks.withColumn("weight", weight).withColumn(
        "share", F.greatest(F.lit(1), F.round(F.col("weight") * resolution / F.sum("weight").over(everything))).cast("long"))
    phases = (
        shares.agg(F.array_sort(F.collect_list(F.struct("source_key", "share", F.expr("blocks div share").alias("full"),
                                                        F.expr("blocks % share").alias("rest")))).alias("sources"))
        .withColumn("starts", F.expr("array_sort(array_distinct(flatten(transform(sources, s -> array(0L, s.full, s.full + 1)))))"))
        .select("sources", F.posexplode("starts").alias("n", "start"), "starts")
        .withColumn("rounds", F.expr("coalesce(get(starts, n + 1), start + 1) - start")).drop("starts")
        .withColumn("left", F.expr(
            "transform(sources, s -> case when start < s.full then s.share when start = s.full then s.rest else 0L end)"))
        .withColumn("shares", F.expr("transform(sources, (s, i) -> if(left[i] > 0, s.share, 0L))"))
        .withColumn("width", F.expr("aggregate(shares, 0L, (a, b) -> a + b)")).where("width > 0")
        .withColumn("picks", F.expr(_ROUND)).withColumn("length", F.size("picks").cast("long"))
        .withColumn("base", F.coalesce(F.sum(F.expr("length * rounds")).over(
            Window.partitionBy(F.lit(1)).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    own = phases.select("start", "base", "length", "picks", F.posexplode("sources").alias("i", "s")).select(
        "s.source_key", "s.share",
        F.struct("start", "base", "length", F.expr("filter(sequence(0L, length - 1), t -> picks[int(t)] = i)").alias("slots")).alias("phase"))
    return own.where("size(phase.slots) > 0").groupBy("source_key", "share").agg(F.array_sort(F.collect_list("phase")).alias("phases"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, other_weight: float = 1.0, size_power: float = 0.0,
                block_rows: int = 1, resolution: int = 1000, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """All rows of `docs` in mixed order, with mix_block and mix_row: read by (mix_block, mix_row).

    Each source is shuffled by `seed` and cut into blocks of `block_rows` rows.
    At every point of the sequence, a source is less than one block away from
    its target weight times the blocks so far. Once a source has run out, the
    others share its slots by their weights, so every row comes exactly once
    (within the round in which sources run out, a source can be off by less
    than one block more for each of them).
    `weights` maps values of `source` to positive numbers; other sources, and
    the rows without one (together one more source), have `other_weight` times
    their number of blocks to the `size_power`: by default all the same, and with 1
    their natural shares, so that all last to the end.
    Weights are rounded to parts of `resolution`, which must exceed the number
    of sources for weights to be told apart.

    The result is range-partitioned and sorted, so files written from it follow
    the sequence. Repeated rows are separate rows. Columns named mix_block or
    mix_row are replaced.
    """
    if any(not w > 0 for w in [*(weights or {}).values(), other_weight]):
        raise ValueError("weights must be positive")
    docs = docs.drop("mix_block", "mix_row")
    buckets = max(1, docs.count() // BUCKET_ROWS)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    keyed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), key.alias("source_key"),
                        F.pmod(order, F.lit(buckets)).alias("bucket"), order.alias("order"), row_hash(docs).alias("tie"))
    counts = keyed.groupBy("source_key", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    blocks = counts.groupBy("source_key").agg(F.ceil(F.sum("n") / block_rows).alias("blocks"))
    weight = F.lit(float(other_weight)) * F.pow("blocks", F.lit(float(size_power)))
    for source, w in (weights or {}).items():
        weight = F.when(F.col("source_key") == f"={source}", F.lit(float(w))).otherwise(weight)
    plan = counts.join(_schedule(blocks, weight, resolution), "source_key").withColumn(
        "first", F.expr(f"before div {block_rows} div share")).withColumn("last", F.expr(f"(before + n - 1) div {block_rows} div share"))
    # A bucket only carries the phases that its rows fall into.
    plan = plan.select("source_key", "bucket", "before", "share", F.expr(
        "filter(phases, (p, i) -> p.start <= last and coalesce(get(phases, i + 1).start > first, true))").alias("phases"))
    numbered = keyed.withColumn("k", F.row_number().over(Window.partitionBy("source_key", "bucket").orderBy("order", "tie")) - 1)
    placed = (
        numbered.join(plan, ["source_key", "bucket"])
        .withColumn("k", F.col("k") + F.col("before"))
        .withColumn("block", F.expr(f"k div {block_rows}"))
        .withColumn("phase", F.expr("element_at(filter(phases, p -> p.start <= block div share), -1)"))
        .select("row.*", F.expr("phase.base + (block div share - phase.start) * phase.length + phase.slots[int(block % share)]").alias("mix_block"),
                F.expr(f"cast(k % {block_rows} as int)").alias("mix_row"))
    )
    total = max(1, blocks.agg(F.sum("blocks")).first()[0] or 0)
    parts = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionById(parts, F.expr(f"cast(mix_block * {parts} div {total} as int)")).sortWithinPartitions("mix_block", "mix_row")
