"""Mix sources to target weights by capped water-filling.

Every source has a weight and a size in words. The mix shares out a total number of words in
proportion to the weights, but a source can be repeated at most ``max_epochs`` times: sources
above that are clamped, and what they cannot give is shared again among the others by weight,
until no source is above its cap.

A source whose target is 1.3 times its size gives every document once, and a seeded choice of
documents once more. The choice takes documents in the order of a seeded hash while their
words fit into the fraction. Later documents, the largest that fit first, then fill what is left, so a
source misses its target by less than its smallest document that was not chosen. The
place where the words run out is found from sums over hash buckets, so no task sorts a whole
source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colshare.llm.columns import count_words
from colshare.session import materialize, new_work_dir

KEY_BITS, BUCKET_BITS = 63, 12


def order_key(seed: int, *parts: Column | str) -> Column:
    """A seeded position of a row in [0, 2^63): equal rows have equal positions."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 1)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with NULL last, the ``weights`` in turn.

    One task ranks the source names; there are as many rows as sources, not documents.
    """
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(turn, ((rank - 1) % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The targets add up to ``share`` times all sizes, or to all caps if those are less. Sources
    reach their caps in the order of cap / weight, so the clamped ones are a prefix of that
    order: source i is clamped if the level left when all before it are clamped would lift it
    to its cap. The rest share what remains by weight.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    every = Window.partitionBy(F.lit(0))
    filling = every.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    leveled = (sources.withColumn("_cap", cap)
               .withColumn("_total", F.sum("source_size").over(every) * F.lit(float(share)))
               .withColumn("_clamped", level * F.col("weight") >= F.col("_cap")))
    free = ~F.col("_clamped")
    rest = (F.col("_total") - F.coalesce(F.sum(F.when(~free, F.col("_cap"))).over(every), F.lit(0.0))) \
        / F.sum(F.when(free, F.col("weight"))).over(every)
    target = F.when(free, F.least(rest * F.col("weight"), F.col("_cap"))).otherwise(F.col("_cap"))
    return leveled.withColumn("target", target).drop("_cap", "_total", "_clamped")


def prefix_cuts(rows: DataFrame, limits: DataFrame, group: list[str]) -> DataFrame:
    """For each group, the bound ``cut`` below which the keys of its rows lie whose sizes, in key order,
    fit into ``limit``, and the words ``used`` by them.

    ``rows`` has the group's columns, size and key; ``limits`` has them and ``limit``, above 0 and at
    most the group's size. Only the hash bucket in which the words run out is put in order. Rows with
    equal keys fit together or not at all.
    """
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    names = {c: f"_{c}" for c in group}
    bucket = F.shiftright("key", KEY_BITS - BUCKET_BITS).cast("int")
    sums = rows.groupBy(*group, bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    run = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(run), F.lit(0)))
    edge = sums.join(limits.withColumnsRenamed(names), same).where(
        (F.col("limit") > F.col("before")) & (F.col("limit") <= F.col("before") + F.col("words"))) \
        .select(*[F.col(c).alias(n) for c, n in names.items()], F.col("bucket").alias("_bucket"), "before", "limit")
    upto = Window.partitionBy(*group).orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    inside = rows.join(edge, same & (bucket == F.col("_bucket"))).withColumn("_taken", F.col("before") + F.sum("size").over(upto))
    fits = F.col("_taken") <= F.col("limit")
    return inside.groupBy(*group).agg(
        F.coalesce(F.max(F.when(fits, F.col("key") + 1)), F.min("key")).alias("cut"),
        F.coalesce(F.max(F.when(fits, F.col("_taken"))), F.first("before")).alias("used"))


def fill_gap(gap: Column, sizes: Column) -> Column:
    """Which documents fill ``gap``: of each size in ``sizes`` (structs of size and n, largest first) as many as
    still fit. What is left is less than the smallest document that was not taken."""
    start = F.struct(gap.cast("double").alias("left"), F.array().cast("array<struct<size:bigint,words:bigint>>").alias("taken"))

    def step(state: Column, own: Column) -> Column:
        words = F.least(F.floor(state["left"] / own["size"]), own["n"]) * own["size"]
        return F.when(words > 0, F.struct((state["left"] - words).alias("left"), F.concat(
            state["taken"], F.array(F.struct(own["size"].alias("size"), words.alias("words")))).alias("taken"))).otherwise(state)

    return F.aggregate(sizes, start, step, lambda state: state["taken"])


def repetition_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often each document is taken: ``whole`` times, and once more if its order key is
    below ``cut``, or below the bound that ``fill`` names for documents of its size.

    ``sized`` has (source, size, key), ``targets`` has (source, source_size, target). A source has
    fewer different sizes than the square root of twice its words, so its row stays small.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = targets.withColumn("whole", F.floor(rate + 1e-12).cast("int")) \
        .withColumn("extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    limits = plan.where("extra > 0").select("source", F.col("extra").alias("limit"))
    cuts = _join_source(prefix_cuts(sized, limits, ["source"]), limits, "inner") \
        .select("source", "cut", (F.col("limit") - F.col("used")).alias("gap"))
    later = _join_source(sized, cuts, "inner").where("key >= cut AND size > 0 AND size <= gap")
    counts = later.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.first("gap").alias("gap"))
    sizes = F.sort_array(F.collect_list(F.struct("size", "n")), asc=False)
    chosen = counts.groupBy("source").agg(F.first("gap").alias("gap"), sizes.alias("sizes")) \
        .select("source", F.explode(fill_gap(F.col("gap"), F.col("sizes"))).alias("own")) \
        .select("source", "own.size", F.col("own.words").alias("limit"))
    fill = prefix_cuts(later.select("source", "size", "key"), chosen, ["source", "size"]) \
        .groupBy("source").agg(F.collect_list(F.struct("size", F.col("cut").alias("below"))).alias("fill"))
    plan = _join_source(_join_source(plan.drop("extra"), cuts.drop("gap"), "left"), fill, "left")
    return plan.withColumns({"cut": F.coalesce("cut", F.lit(0)), "fill": F.coalesce("fill", F.array())})


def _join_source(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right = right.withColumnRenamed("source", "_rs")
    return left.join(right, F.col("source").eqNullSafe(F.col("_rs")), how).drop("_rs")


def plan_mix(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents as (doc_id, source, size, key) and the plan with one row per source.

    Both are written tables: the texts are read once. A NULL source is a source of its own and
    comes last; empty texts have size 0; an empty table gives empty results.
    """
    work = work_dir or new_work_dir(docs.sparkSession, "mixing")
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
        order_key(seed, id_col, text_col).alias("key")), work + "/sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(fill_targets(cyclic_weights(sources, weights), share, max_epochs), work + "/targets")
    return sized, materialize(repetition_plan(sized, targets), work + "/plan")


def repeats(key: Column, size: Column) -> Column:
    """How often the mix takes a row that is joined with its source's plan."""
    fills = F.exists("fill", lambda f: (f["size"] == size) & (key < f["below"]))
    return F.col("whole") + F.when((key < F.col("cut")) | fills, 1).otherwise(0)


def mix_counts(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float,
               seed: int = 0, **columns: str) -> DataFrame:
    """Per document: doc_id, size, source_size, target of its source, and the words taken. Equal rows are
    taken equally often; an empty table gives no rows."""
    sized, plan = plan_mix(docs, weights, share, max_epochs, seed, **columns)
    return _join_source(sized, plan, "inner").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repeats(F.col("key"), F.col("size"))).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float,
                  seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, all columns kept. Equal
    rows are taken equally often; an empty table gives no rows."""
    _, plan = plan_mix(docs, weights, share, max_epochs, seed, id_col, text_col, source_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       order_key(seed, id_col, text_col).alias("key"), count_words(F.col(text_col)).alias("size"))
    taken = _join_source(rows, plan, "inner").withColumn("n", repeats(F.col("key"), F.col("size"))).where("n > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("n")))).select("row.*")
