"""Cleaning operators: missing-value rules, marker tokens, imputation, renaming, removal counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import normalize_name


def is_missing(c, tokens: Sequence[str] = ("",)) -> Column:
    """True when the value is NULL or equals one of the marker tokens exactly."""
    col = F.col(c) if isinstance(c, str) else c
    if not tokens:
        return col.isNull()
    return col.isNull() | col.cast("string").isin(list(tokens))


def missing_count(cols: Sequence[str], tokens: Sequence[str] = ("",)) -> Column:
    """Number of the listed columns that are missing (NULL or a marker token)."""
    terms = [F.when(is_missing(c, tokens), 1).otherwise(0) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def drop_sparse_rows(df: DataFrame, max_missing: int = 3, tokens: Sequence[str] = ("",),
                     cols: Sequence[str] | None = None) -> DataFrame:
    """Keeps rows with at most ``max_missing`` missing values among ``cols`` (default: all)."""
    return df.where(missing_count(cols or df.columns, tokens) <= max_missing)


def nullify_tokens(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ("NULL",)) -> DataFrame:
    """Turns marker text into SQL NULL in the listed columns; exact and case-sensitive."""
    toks = list(tokens)
    return df.withColumns({c: F.when(~F.col(c).isin(toks), F.col(c)) for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str], how: str = "any") -> DataFrame:
    """Drops rows with NULL (or NaN) in any (``how="any"``) or all (``"all"``) listed columns."""
    return df.na.drop(how=how, subset=list(cols))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replaces NULL with a per-column default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def keep_present(df: DataFrame, col: str, tokens: Sequence[str] = ("NULL",)) -> DataFrame:
    """Keeps rows whose value is neither NULL nor a marker token."""
    return df.where(~is_missing(col, tokens))


def global_mean_value(df: DataFrame, col) -> Column:
    """The mean of a column over the whole DataFrame as a scalar-subquery Column.

    Spark computes the one-row aggregate once (partial then final aggregation) and substitutes
    its value; nothing is collected by the caller and no join is needed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return df.select(F.avg(c)).scalar()


def impute_mean(df: DataFrame, col: str, out_col: str | None = None,
                flag_col: str | None = None) -> DataFrame:
    """Replaces NULLs in ``col`` by the global mean of its present values.

    NULL stays NULL only when no row has a value. ``flag_col`` marks imputed rows.
    """
    mean = global_mean_value(df, col)
    out = df.withColumn(out_col or col, F.coalesce(F.col(col), mean))
    if flag_col:
        out = out.withColumn(flag_col, F.col(col).isNull())
    return out


def rename_columns(df: DataFrame, dictionary: Mapping[str, str]) -> DataFrame:
    """Renames every column by position to its normalised translation.

    Names without a translation stay as they are. Fails before anything is written when two
    columns would get the same name.
    """
    names = [normalize_name(dictionary[c]) if c in dictionary else c for c in df.columns]
    seen: dict[str, str] = {}
    for src, dst in zip(df.columns, names):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both become {dst!r}")
        seen[dst] = src
    return df.toDF(*names)


def removal_report(df: DataFrame, rules: Sequence[tuple[str, Column]],
                   chained: bool = False) -> DataFrame:
    """Counts, in one pass, the rows each keep-rule removes.

    ``rules`` are ``(name, keep_condition)`` pairs. Independent rules all see the whole input;
    chained rules each see the rows the earlier ones kept. A NULL condition removes the row.
    Returns ``(rule, rows_in, rows_out, removed)`` in rule order.
    """
    aggs = [F.count(F.lit(1)).alias("n0")]
    keep_so_far = F.lit(True)
    for i, (_, cond) in enumerate(rules, start=1):
        keep = F.coalesce(cond, F.lit(False))
        keep_so_far = (keep_so_far & keep) if chained else keep
        aggs.append(F.count_if(keep_so_far).alias(f"n{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, (name, _) in enumerate(rules, start=1):
        rows_in = F.col(f"n{i - 1}") if chained else F.col("n0")
        rows.append(F.struct(F.lit(i).alias("pos"), F.lit(name).alias("rule"),
                             rows_in.alias("rows_in"), F.col(f"n{i}").alias("rows_out")))
    return (counts.select(F.inline(F.array(*rows)))
            .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
            .orderBy("pos").drop("pos"))


def project(df: DataFrame, *cols) -> DataFrame:
    """Selects, aliases and derives columns: Column objects, column names, or SQL expressions
    (``"if(`学历要求` is null, '学历不限', `学历要求`) AS education"``)."""
    exprs = []
    for c in cols:
        if isinstance(c, str) and c not in df.columns:
            exprs.append(F.expr(c))
        else:
            exprs.append(c)
    return df.select(*exprs)


def drop_sparse_lines(df: DataFrame, col: str = "line", max_missing: int = 3,
                      tokens: Sequence[str] = ("",)) -> DataFrame:
    """Line-mode sparse rule: keeps lines with at most ``max_missing`` fields equal to a marker
    token, fields counted by a plain comma split (quotes ignored, trailing empty fields dropped),
    and replaces the line by its remaining fields rejoined."""
    from tessera.functions.text import count_tokens, join_fields, split_fields

    fields = split_fields(col)
    return (df.where(count_tokens(fields, tokens) <= max_missing)
            .withColumn(col, join_fields(fields)))


def missing_profile(df: DataFrame, columns: Sequence[str], kinds: Mapping[str, object]) -> DataFrame:
    """Per column, how many rows are missing in each of several ways, counted in one pass.

    ``kinds`` maps an output name to a function of a column returning a boolean Column (for
    example ``{"nulls": lambda c: c.isNull()}``). Each row is unpivoted into one
    ``(column, value)`` pair per listed column (as text) and the pairs are aggregated per column,
    partially within each task, so nothing but one row per column and task is shuffled.
    Returns ``(column, <kind>..., rows)`` in column order.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column"), F.col(c).cast("string").alias("_v"))
        for i, c in enumerate(columns)]))
    long = df.select(pairs.alias("_p")).select("_p.*")
    aggs = [F.count_if(test(F.col("_v"))).alias(k) for k, test in kinds.items()]
    return (long.groupBy("_pos", "column").agg(*aggs, F.count(F.lit(1)).alias("rows"))
            .orderBy("_pos").drop("_pos"))


def sparse_line_report(lines: DataFrame, col: str = "line", max_missing: int = 3,
                       tokens: Sequence[str] = ("",), rule: str = "sparse_lines") -> DataFrame:
    """Removal count of the line-mode sparse rule over raw CSV lines, in one pass:
    ``(rule, rows_in, rows_out, removed)``. Fields are counted by a plain comma split (quotes
    ignored, trailing empty fields dropped), as :func:`drop_sparse_lines` does."""
    from tessera.functions.text import count_tokens, split_fields

    keep = count_tokens(split_fields(col), tokens) <= max_missing
    return removal_report(lines, [(rule, keep)])
