"""From raw documents to a training mix, in five stages.

``run(spark, data_dir)`` takes ``documents`` (and ``benchmark``) from a folder of tables. Each stage
is a function of ``(spark, docs, data_dir)``; what it returns is written as Parquet and read again
as the next one's documents, so a lost executor repeats at most part of one stage.

All stages keep every column of the documents, whatever other columns there are, and treat rows
alike that are equal in all columns. An empty table stays empty. How NULL, empty and repeated
texts are treated is told with each stage.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tessera.llm import decontamination, jaccard, language, mixing, pseudonyms
from tessera.llm.scratch import brief_shuffles
from tessera.sources.tables import load_table, table_path
from tessera.sources.workspace import checkpoint_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _free(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _row_hash(docs: DataFrame) -> Column:
    """A hash of all columns that also tells where a NULL stands; hashing alone skips NULLs, and maps."""
    values = []
    for field in docs.schema:
        column = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType))
        values += [column.isNull(), F.to_json(F.struct(column.alias("v")), {"ignoreNullFields": "false"}) if nested else column]
    return F.xxhash64(*values)


def with_plain_names(stage: Stage) -> Stage:
    """Lets a stage take documents whose columns have names with dots or other signs in them."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain = {}
        for i, name in enumerate(docs.columns):
            if not re.fullmatch(r"\w+", name):
                plain[_free(docs, f"column_{i}")] = name
        back = {name: new for new, name in plain.items()}
        out = stage(spark, docs.toDF(*(back.get(c, c) for c in docs.columns)), data_dir)
        return out.toDF(*(plain.get(c, c) for c in out.columns))

    return run


@with_plain_names
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told and names the language where it is missing.

    NULL, empty and letterless texts go. A language that is given stays as it is. Where no document
    has one, there is nothing to learn from, and all texts with letters stay without a language.
    """
    trees = language.train(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    names = _free(docs, "told_language"), _free(docs, "told_score")
    told = language.predicted(docs, trees, names)
    kept = told.where((F.col(names[0]) != language.UNKNOWN) & (F.col(names[1]) >= 0.5))
    return kept.withColumn("lang", F.coalesce("lang", names[0])).select(docs.columns)


@with_plain_names
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that links of similar texts hold together.

    Texts without words are similar to nothing; of rows equal in all columns one stays.
    """
    row = _free(docs, "row_hash")
    rows = docs.withColumn(row, _row_hash(docs))
    groups = jaccard.components(rows.select(F.col(row).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row)).distinct()
    return rows.join(kept, row).dropDuplicates([row]).select(docs.columns)


@with_plain_names
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of ``benchmark``, up to a tenth of edits."""
    return decontamination.without_leaks(docs, load_table(spark, data_dir, "benchmark"))


@with_plain_names
def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms; other texts, NULL among them, stay as they are."""
    new = _free(docs, "new_text")
    replaced = pseudonyms.with_pseudonyms(docs, pseudonyms.KEY, new)
    columns = {"text": F.col(new)}
    if "n_chars" in docs.columns:
        changed = ~F.col("text").eqNullSafe(F.col(new))
        columns["n_chars"] = F.when(changed, F.char_length(new)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return replaced.select(*(columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns))


@with_plain_names
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: one row for every copy of a document, numbered in the column ``copy``.

    Documents that the mix leaves out, such as those of sources above their weight, go.
    """
    row, copies = _free(docs, "row_hash"), _free(docs, "copies")
    rows = docs.withColumn(row, _row_hash(docs))
    mix = mixing.mixed(rows.select(F.col(row).alias("doc_id"), "source", "text"))
    taken = mix.groupBy(F.col("doc_id").alias(row)).agg(F.sum("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
    chosen = rows.join(taken, row).dropDuplicates([row])
    return chosen.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(_free(docs, "copy")))


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the training mix."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        found = stage(spark, docs, data_dir)
        with brief_shuffles(spark):
            found.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
