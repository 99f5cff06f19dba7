"""Quality rules: simple text statistics and robust multivariate outliers.

Every document gets a vector of statistics (length, word length, symbols, repetition). For each
language and source the minimum-covariance-determinant estimate finds the centre and spread of
the most concentrated share of its documents, and a document whose Mahalanobis distance from
that centre exceeds a chi-square bound is rejected. The estimate is made by concentration steps
over all documents: each step keeps the nearest share and re-estimates from it, as DataFrame
aggregations, so that a source with a third of all rows is summed in every task before the
shuffle.

A NULL or empty text has no words and fails the base rule; NULL languages and sources form
groups of their own; repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import SpanHash, counts, mix, sequence_hash, slices, text_buffer, words
from tessera.sources.tables import load_table
from tessera.sources.workspace import checkpoint_root

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = 1
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The least spread of each transformed statistic. Where most documents of a group agree exactly
#: (no symbols, no repeats), a tiny deviation must not count as an outlier. For symbols and repeats it
#: is what chance alone makes of such counts in the shortest texts judged, of 50 words and about 250
#: letters: the root of a count varies by a half, and repeated words come in threes.
LEAST_SPREAD = [0.7, 0.12, (0.25 / 250) ** 0.5, (0.25 / 50) ** 0.5, (0.75 / 50) ** 0.5]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it is a later occurrence."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The five counts of every text of a column."""
    raw, offsets = text_buffer(column)
    n = len(offsets) - 1
    starts, ends, row = words(raw, offsets)
    span = SpanHash(raw)
    letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[raw])])

    breaks = np.flatnonzero(raw == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_row = np.searchsorted(offsets, line_start, "right") - 1
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    _, later = repeated(span(line_start, line_end) ^ salt[line_row])

    windows = sequence_hash(span(starts, ends), 3)
    inside = row[2:] == row[:-2] if len(row) > 2 else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    many, _ = repeated(windows[at] ^ salt[row[at]])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at[many] + k] = True
    return {
        "n_words": counts(row, n),
        "word_chars": np.bincount(row, letters[ends] - letters[starts], n).astype(np.int64),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": counts(line_row[later], n),
        "n_repeat_words": counts(row[covered], n),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the five counts of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_statistics(batch.column(3))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(found[c], pa.int64()) for c in STATISTICS)],
                names=["doc_id", "lang", "source", *STATISTICS])

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATISTICS))


def _transformed() -> list[Column]:
    """The statistics on scales where most documents lie roughly evenly about a centre."""
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [F.log1p("n_words"), F.log(chars / n), F.sqrt(F.col("n_symbols") / chars),
            F.sqrt(F.col("n_dup_lines") / n), F.sqrt(F.col("n_repeat_words") / n)]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of columns ``x0 ..`` under ``centre`` and ``inverse``."""
    d = [F.col(f"x{i}") - F.col("centre")[i] for i in range(size)]
    terms = [d[i] * d[j] * F.col("inverse")[i * size + j] * F.lit(1.0 if i == j else 2.0)
             for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def _inverted(moments: DataFrame, size: int, least: list[float], widen: float) -> DataFrame:
    """Per group: centre and inverse covariance from sums; a few rows of small matrices."""
    upper = [(i, j) for i in range(size) for j in range(i, size)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            n = f["n"].to_numpy(float)
            mean = f[[f"s{i}" for i in range(size)]].to_numpy() / n[:, None]
            cov = np.zeros((len(f), size, size))
            for i, j in upper:
                cov[:, i, j] = cov[:, j, i] = f[f"p{i}_{j}"] / n - mean[:, i] * mean[:, j]
            cov = widen * cov + np.diag(np.square(least))
            inverse = np.linalg.inv(cov) if len(f) else cov
            yield pd.DataFrame({"g_lang": f["g_lang"], "g_source": f["g_source"],
                                "centre": list(mean), "inverse": list(inverse.reshape(len(f), -1))})

    return moments.mapInPandas(
        run, "g_lang string, g_source string, centre array<double>, inverse array<double>")


def concentrated(points: DataFrame, size: int, least: list[float] = LEAST_SPREAD,
                 share: float = 0.75, steps: int = 3) -> DataFrame:
    """The minimum-covariance-determinant centre and inverse spread of every group.

    ``points`` has ``g_lang, g_source, x0 .. x{size-1}``. The start is the median with the median
    distance from it as the spread; each step then keeps the nearest ``share`` of every group.
    ``widen`` makes the spread of the kept share that of all (the usual consistency factor).
    """
    keys = ["g_lang", "g_source"]
    xs = [f"x{i}" for i in range(size)]
    middle = points.groupBy(*keys).agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{x}") for x in xs))
    near = _matched(points, middle)
    spread = near.groupBy(*keys).agg(
        F.array(*(F.first(f"m{x}") for x in xs)).alias("centre"),
        *(F.percentile_approx(F.abs(F.col(x) - F.col(f"m{x}")), 0.5, 1000).alias(f"a{x}") for x in xs))
    inverse = [1 / (F.pow(1.4826 * F.col(f"ax{i}"), 2) + least[i] ** 2) if i == j else F.lit(0.0)
               for i in range(size) for j in range(size)]
    fit = spread.select(*keys, "centre", F.array(*inverse).alias("inverse")).checkpoint()
    widen = 1.55  # 1 / P(chi2[size + 2] <= quantile(share)), at share 0.75 and five statistics
    for _ in range(steps):
        far = _matched(points, fit).withColumn("d", _distance(size))
        bound = far.groupBy(*keys).agg(F.percentile_approx("d", share, 1000).alias("bound"))
        kept = _matched(far.drop("centre", "inverse"), bound).where("d <= bound")
        sums = kept.groupBy(*keys).agg(
            F.count("*").alias("n"), *(F.sum(x).alias(f"s{i}") for i, x in enumerate(xs)),
            *(F.sum(F.col(xs[i]) * F.col(xs[j])).alias(f"p{i}_{j}")
              for i in range(size) for j in range(i, size)))
        fit = _inverted(sums, size, least, widen).checkpoint()
    return fit


def _matched(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds each row's group columns; ``groups`` has one row a group."""
    return rows.join(groups, ["g_lang", "g_source"])


def judge(docs: DataFrame, max_distance: float = 30.86) -> DataFrame:
    """``doc_id``, the five counts, ``base_failed``, ``distance`` and ``kept`` of every document.

    The base rule fails documents under 50 words or with over half of their words in repeated
    three-word windows. ``max_distance`` is the squared distance that one in 100,000 normal
    vectors of five statistics exceeds.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    checkpoint_root(docs.sparkSession)
    # NULL keys become values that no real key has, so that the joins below match them
    group = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(f"g_{c}") for c in ("lang", "source")]
    stats = with_statistics(docs).select(
        "doc_id", *STATISTICS, failed.alias("base_failed"), *group,
        *(x.alias(f"x{i}") for i, x in enumerate(_transformed()))).checkpoint()
    fit = concentrated(stats.where("not base_failed"), len(LEAST_SPREAD))
    judged = stats.join(fit, ["g_lang", "g_source"], "left").withColumn("distance", _distance(len(LEAST_SPREAD)))
    return judged.select("doc_id", *STATISTICS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    return judge(load_table(spark, data_dir, "documents"))
