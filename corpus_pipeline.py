"""Prepare a training corpus: every stage reads what the one before it kept.

1. Documents whose language can't be told go: those without letters.
2. One document of each class of near copies stays.
3. Documents that hold a benchmark item go.
4. Personal data is replaced with pseudonyms.
5. Texts are encoded to token ids.

A stage takes the session, the documents so far and the folder of tables. All but the last
return the columns of the documents. Null and empty texts have no language, so they leave
with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import language_id
from reelhouse.llm.bpe_codec import encode
from reelhouse.llm.decontaminate import find_leaks
from reelhouse.llm.id_filter import split_by_ids
from reelhouse.llm.jaccard_join import similar_documents
from reelhouse.llm.jobs import BYTE_BPE, pseudonym_key
from reelhouse.llm.pseudonyms import pseudonymized
from reelhouse.llm.vocabulary import default_file
from reelhouse.tables import fresh_lake_root, read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a new column, and its name, that tells them apart.

    Documents may lack an id or share one while their texts differ, so the key stands for both.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language. The model learns from the labels of the corpus itself."""
    model = language_id.fit(docs, "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.identified(F.col("text"), model)["language"] != language_id.UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of documents that are at least 80 percent alike, keep the smallest id."""
    keyed, key = _keyed(docs)
    classes = similar_documents(keyed, key, "text", width=5, percent=80).select(key, "component_id")
    # Any id comes before a missing one.
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    members = keyed.select("doc_id", key).join(classes, key)
    firsts = members.groupBy("component_id").agg(F.min(rank)[key].alias("first"), F.count("*").alias("n_rows")).where("n_rows > 1")
    in_classes = classes.join(firsts, "component_id").select(key, (F.col(key) == F.col("first")).alias("_is_first")).checkpoint()
    # Most documents are alone in their class and need no join.
    maybe, alone = split_by_ids(keyed, key, in_classes)
    kept = maybe.join(in_classes, key, "left").where(F.coalesce("_is_first", F.lit(True))).dropDuplicates([key, "doc_id"])
    return alone.select(docs.columns).unionByName(kept.select(docs.columns))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, small edits included."""
    keyed, key = _keyed(docs)
    leaked = find_leaks(keyed, read_table(spark, sf_dir, "benchmark"), key, "text").select(key).distinct()
    return keyed.join(leaked, key, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data, and bring the number of characters up to date."""
    replaced = docs.withColumn("text", pseudonymized(F.col("text"), pseudonym_key(spark)))
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    encoded = docs.select("doc_id", "lang", "source", encode(F.col("text"), default_file(BYTE_BPE)).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("personal data", replace_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each stage's result in the shared work area."""
    lake = fresh_lake_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{lake}/stage-{number}")
        docs = spark.read.parquet(f"{lake}/stage-{number}")
    return docs
