"""Mixing sources to target weights along a time-varying curriculum.

Each source has a schedule: its weight over training time, as straight lines between given
points. The integral of a schedule is the source's share of the words to be taken, limited
by how often a text may repeat. Within a source, documents follow in an order drawn from
their ids; the words before a document say how much of the source's demand is met when its
turn comes, and inverting the integrated schedule turns that into its training position.

Running totals are taken in two steps, over blocks of each source and inside the blocks,
so a source holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docnest.llm.text import WORD_PATTERN, read_table
from docnest.operators.materialize import materialize

Schedule = Sequence[tuple[float, float]]  # (time, weight) points, times from 0.0 to 1.0

# A fading, a steady and a growing source; they integrate to 3, 1 and 2.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 4.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (1.0, 3.0)))
BLOCK_BITS = 12
# Cuts a text right after each word, leaving the white space with the word that follows.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def integral(schedule: Schedule) -> float:
    return sum((w0 + w1) / 2 * (t1 - t0) for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def _time_of(schedule: Schedule, share: Column) -> Column:
    """The time by which ``share`` (0 to 1) of the schedule's integral has passed."""
    whole, before, result = integral(schedule), 0.0, None
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        rest = F.greatest(share * whole - before, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        time = F.lit(t0) + F.coalesce(2 * rest / F.nullif(root + w0, F.lit(0.0)), F.lit(0.0))
        result = time if result is None else F.when(share * whole >= before, time).otherwise(result)
        before += (w0 + w1) / 2 * (t1 - t0)
    return F.least(result, F.lit(1.0))


def _targets(sources: DataFrame, schedules: Sequence[Schedule], share: float, max_repeats: int) -> DataFrame:
    """One row per source with the words to take from it.

    A source is full when its weighted part of what the fuller ones leave exceeds
    ``max_repeats`` times its size; the words left over are shared among the rest by weight.
    """
    by_name = Window.orderBy(F.col("__source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", "__rank")
    weight = F.element_at(F.array(*[F.lit(float(integral(s))) for s in schedules]), F.col("__schedule") + 1)
    ranked = (sources.withColumn("__rank", F.row_number().over(by_name) - 1)
              .withColumn("__schedule", F.col("__rank") % len(schedules)).withColumn("weight", weight)
              .withColumn("limit", F.col("__source_size") * float(max_repeats))
              .withColumn("room", F.col("limit") / F.col("weight"))
              .withColumn("wanted", F.sum("__source_size").over(everything) * share))
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.col("wanted") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    full = ranked.withColumn("full", level >= F.col("room"))
    left = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / open_weight)
    return full.withColumn("__target", target).select("__source", "__source_size", "__rank", "__schedule", "__target")


def _turn(id_col: str) -> Column:
    """Hash that puts the documents of a source in order."""
    return F.xxhash64(F.lit("order"), id_col)


def plan_mix(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, share: float = 1.5, max_repeats: int = 2,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` plus __size, __source_size, __target, __taken (words per pass) and __times.

    Schedules go to the sources in the order of their names, NULL last, and repeat. All
    sources together give ``share`` times the words they hold. ``__taken`` lists the words
    each pass over the source takes from the document: all, none, or the first ones where the
    source's demand ends; ``__times`` lists the training positions of these passes. NULL and
    empty texts have no words. The same input always gives the same plan.
    """
    order = _turn(id_col)
    sized = (docs.withColumn("__source", F.col(source_col))
             .withColumn("__size", F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long"))
             .withColumn("__order", order).withColumn("__block", F.shiftrightunsigned("__order", 64 - BLOCK_BITS)))
    blocks = materialize(sized.groupBy("__source", "__block").agg(F.sum("__size").alias("words")), "mix-blocks")
    sources = _targets(blocks.groupBy("__source").agg(F.sum("words").alias("__source_size")),
                       schedules, share, max_repeats)
    earlier = Window.partitionBy("__source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("__source", "__block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("__offset"))
    offsets = (offsets.join(sources.withColumnRenamed("__source", "__name"), F.col("__source").eqNullSafe(F.col("__name")))
               .drop("__name").withColumnsRenamed({"__source": "__of", "__block": "__at"}))
    inside = (Window.partitionBy("__source", "__block").orderBy("__order", id_col, F.xxhash64(text_col))
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("__inside", F.coalesce(F.sum("__size").over(inside), F.lit(0)))
              .join(offsets, F.col("__source").eqNullSafe(F.col("__of")) & (F.col("__block") == F.col("__at"))))
    start = F.col("__offset") + F.col("__inside")
    begins = [start + F.col("__source_size") * i for i in range(max_repeats)]
    wanted = F.round("__target").cast("long")
    times = []
    for begin in begins:
        met = F.coalesce(begin / F.nullif(F.col("__target"), F.lit(0.0)), F.lit(0.0))
        by_schedule = [F.when(F.col("__schedule") == i, _time_of(s, met)) for i, s in enumerate(schedules)]
        times.append(F.coalesce(*by_schedule))
    taken = [F.least(F.greatest(wanted - begin, F.lit(0)), F.col("__size")) for begin in begins]
    return (placed.withColumn("__taken", F.array(*taken)).withColumn("__times", F.array(*times))
            .drop("__source", "__order", "__block", "__inside", "__of", "__at", "__offset", "__rank", "__schedule"))


def mix(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus in training order: ``docs`` with documents left out, repeated, or cut
    after the last word taken where a source's demand ends. Takes the options of ``plan_mix``."""
    plan = plan_mix(docs, text_col=text_col, **options)
    passes = F.explode(F.arrays_zip(F.col("__taken").alias("words"), F.col("__times").alias("time"))).alias("__pass")
    words = F.col("__pass.words").cast("int")
    cut = F.array_join(F.slice(F.split(text_col, WORD_END), F.lit(1), words), "")
    return (plan.select(*docs.columns, "__size", passes).where(words > 0)
            .withColumn(text_col, F.when(words < F.col("__size"), cut).otherwise(F.col(text_col)))
            .orderBy("__pass.time").select(*docs.columns))


def mixed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document, in order of first training position.

    Documents that the mix leaves out have no position and come first, in hashed order.
    """
    plan = plan_mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    taken = F.aggregate("__taken", F.lit(0).cast("long"), lambda total, words: total + words)
    return plan.select(
        "doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), taken.alias("taken"),
        F.when(taken > 0, F.col("__times")[0]).alias("position")).orderBy("position", _turn("doc_id"))
