"""Jobs over whole tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe_codec, language_id, merkle_manifest, quality, token_counts, virtual_slots, warc
from reelhouse.llm.decontaminate import find_leaks
from reelhouse.llm.jaccard_join import similar_documents
from reelhouse.llm.product_codes import compress
from reelhouse.llm.pseudonyms import pseudonymized
from reelhouse.llm.secret_scan import PATTERN_KINDS, find_secrets
from reelhouse.llm.vector_graph import nearest
from reelhouse.llm.vocabulary import default_file
from reelhouse.tables import ensure_checkpoint_dir, fresh_lake_root, read_table

BYTE_BPE = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 512
N_SHARDS = 16
PSEUDONYM_KEY_SETTING = "spark.reelhouse.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the pseudonyms, from the session's settings.

    Whoever knows it can undo them, so set a secret one for a real corpus, and the same for
    all its parts. Without a setting, a key that is no secret serves for trials.
    """
    return spark.conf.get(PSEUDONYM_KEY_SETTING, "trial")


def _fold(n_folds: int):
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both directions."""
    digests = bpe_codec.round_trip(F.col("text"), default_file(BYTE_BPE)).alias("digests")
    return read_table(spark, root, "documents").select("doc_id", digests).select("doc_id", "digests.*")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    documents = read_table(spark, root, "documents")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), default_file(BYTE_BPE)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies: 3-word shingles, at least 90 percent alike."""
    return similar_documents(read_table(spark, root, "documents"), "doc_id", "text", width=3, percent=90)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of a benchmark item in a document, edited ones included."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), "doc_id", "text")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's findings by kind, with digests to compare runs by."""
    found = read_table(spark, root, "documents").select("doc_id", find_secrets(F.col("text"), default_file(BYTE_RANKS)).alias("found"))

    def number(kind: str):
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(listed(F.filter("found", lambda f: f["kind"].isin(*PATTERN_KINDS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def pseudonymize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with personal data replaced."""
    return read_table(spark, root, "documents").select("doc_id", pseudonymized(F.col("text"), pseudonym_key(spark)).alias("text"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language_id.fit(documents.where(~F.col("held_out")), "doc_id", "text", "lang")
    found = documents.select("doc_id", "held_out", language_id.identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    model = quality.fit(documents.where(~F.col("held_out")).join(labels, "doc_id"), "doc_id", "text", "quality")
    scored = documents.select("doc_id", "held_out", quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id", "embedding", "vec_id % 20 = 0", k=20)


def archive_and_read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work area and list what the archives hold."""
    lake = fresh_lake_root(spark, "archives")
    warc.register(spark)
    warc.archive_pages(read_table(spark, root, "pages"), f"{lake}/warc", f"{lake}/repeated")
    records = spark.read.format("warc").load(f"{lake}/warc")
    stored = F.col("payload").isNotNull()

    def page_of(record: str):
        return F.regexp_extract(record, r"(-?\d+)>$", 1).cast("long")

    return records.select(
        page_of("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page_of("refers_to")).alias("refers_to"),
    )


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code of 16 codebook indexes, its error, and the summed error of its label."""
    codes, codebooks = compress(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = codes.checkpoint()
    by_label = codes.groupBy(F.col("kept").alias("label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("kept").eqNullSafe(F.col("label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes, by a map stored in the shared work area."""
    ensure_checkpoint_dir(spark)
    sized = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        virtual_slots.slot_of(F.col("doc_id")).alias("virtual_slot"),
    ).checkpoint()
    lake = fresh_lake_root(spark, "shards")
    plan = virtual_slots.plan_shards(virtual_slots.slot_loads(sized, "virtual_slot", "size"), N_SHARDS)
    virtual_slots.store_map(spark, lake, plan, version=1)
    placed = virtual_slots.in_shards(sized, "virtual_slot", ["doc_id", "text_crc32", "size"], virtual_slots.read_map(spark, lake, version=1))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in a Merkle tree by source, and whether its text without line breaks still passes.

    The line breaks are taken out of about half the documents, told by a checksum of their id.
    """
    documents = read_table(spark, root, "documents")

    def digest(text):
        return merkle_manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(altered).alias("altered_leaf"))
    proven = merkle_manifest.with_proofs(leaves, "source", "doc_id", "leaf")
    checked = proven.withColumn("folded_root", merkle_manifest.folded(F.col("altered_leaf"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
