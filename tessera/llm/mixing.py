"""Mixing sources to target weights by Pareto order sampling.

A document that should appear ``e`` times in expectation gets ``floor(e)`` whole copies for
certain and competes for one more with the inclusion chance ``e - floor(e)``. Documents are
ranked by random odds divided by inclusion odds, and the first ones in that order are taken until
their words reach what the source still needs, so the sample has a fixed size in words whatever
the single chances are. The random numbers are hashes of the document, so reruns agree.

A NULL text has size 0 and NULL is a source like any other. Repeated rows count one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import number_rows
from tessera.sources.tables import load_table
from tessera.sources.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of blank-separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``source, source_size, target``: the words that each source should give to the mix.

    ``sizes`` has ``source, size`` rows. The sources, by code point with NULL last, weigh
    ``weights`` in turn and share the total size. No target exceeds ``most`` times its source;
    the excess goes to the other sources by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(per_source, [F.col("source").asc_nulls_last()], "place")
    ranked = ranked.select(
        "source", "source_size", (most * F.col("source_size")).alias("cap"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                     (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight")).checkpoint()
    # Every pass fixes the sources that reach their cap at the present words per weight. That only
    # raises the share of the others, so the passes end, usually after a few.
    level, fixed = 0.0, -1
    while True:
        full = F.col("cap") <= level * F.col("weight")
        row = ranked.agg(F.sum("source_size").alias("total"), F.count_if(full).alias("fixed"),
                         F.sum(F.when(full, F.col("cap"))).alias("given"),
                         F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        if row["fixed"] == fixed or not row["free"]:
            break
        fixed = row["fixed"]
        level = (row["total"] - (row["given"] or 0.0)) / row["free"]
    return ranked.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def pareto_copies(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Adds ``copies`` to rows of ``doc_id, stratum, size, expected``.

    ``expected`` is each document's own expected number of copies; chances may differ within a
    stratum. The words taken in a stratum differ from the expected ones by half a document.
    """
    chance = F.col("expected") - F.floor("expected")
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = docs.withColumn("chance", chance).withColumn("random", random)
    odds = (F.col("random") / (1 - F.col("random"))) / (F.col("chance") / (1 - F.col("chance")))
    drawn = drawn.withColumn("rank", F.when(F.col("chance") > 0, odds))
    # The running sum of words in rank order, without a task for each stratum: ranges of the
    # order are summed first, and every range starts from the sum of the earlier ones.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (drawn.repartitionByRange(parts, "stratum", "rank", "doc_id")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    sums = ranged.groupBy("stratum", "part").agg(
        F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).alias("words"),
        F.sum(F.col("size") * F.col("chance")).alias("wanted"))
    every = Window.partitionBy("stratum")
    starts = sums.select(
        F.col("stratum").alias("s"), F.col("part").alias("p"), F.sum("wanted").over(every).alias("quota"),
        F.coalesce(F.sum("words").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("start"))
    within = (Window.partitionBy("stratum", "part").orderBy("rank", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("start") + F.coalesce(F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).over(within), F.lit(0))
    joined = ranged.join(starts, F.col("stratum").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    taken = F.col("rank").isNotNull() & (before + F.col("size") / 2 <= F.col("quota"))
    return joined.withColumn("copies", (F.floor("expected") + taken.cast("int")).cast("int")).select(*docs.columns, "copies")


def mixed(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source, source_size, target, copies`` of every document."""
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    targets = source_targets(sizes).withColumnRenamed("source", "of")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", F.col("source").alias("stratum"), "source_size", "target", expected.alias("expected"))
    return pareto_copies(wanted).withColumnRenamed("stratum", "source").drop("expected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of the ``documents`` table takes."""
    mix = mixed(load_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
