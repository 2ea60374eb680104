"""Jobs over a data folder: each applies one operator to its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.tables import read_table
from .curve_search import nearest
from .decontaminate import benchmark_overlaps
from .fill_in_middle import fill_in_middle, restore
from .labelled import fold, training_rows
from .mixing import mix_sizes, word_count
from .page_text import main_text
from .quality import quality_score, train_quality
from .secret_scan import KINDS, scan_secrets, span_list
from .simhash import near_duplicates
from .token_store import tokenize
from .toxicity import toxicity_score, train_toxicity
from .url_rules import judge_urls
from .warc import archive
from .whitening import whiten

# Rules of the crawl's URL filter: verdict, host with its subdomains, path prefix.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
QUALITY_BAR, TOXICITY_BAR = 0.3, 0.7


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``score`` is the chance of label 1, ``predicted`` its verdict; one fold in five is never trained on."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    model = train_quality(training_rows(docs, read_table(spark, data_dir, "labels"), "quality", ~held_out, 20_000))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_BAR).cast("int")))


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, written in compact blocks and listed from the files read back."""
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_file())


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with weighted sources."""
    shared_dir(spark)
    sized = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    return mix_sizes(sized).select("doc_id", "size", "source_size", "target", "taken")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern finds, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = lambda k: F.size(F.filter("found", lambda x: x["rank"] == k)).cast("long")
    base = F.filter("found", lambda x: x["rank"] < KINDS.index("random"))
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:3])],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of benchmark items."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``score`` is the chance of label 1, ``predicted`` its verdict; one fold in three is never trained on."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 3) == 1
    model = train_toxicity(training_rows(docs, read_table(spark, data_dir, "labels"), "toxic", ~held_out, 5000))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXICITY_BAR).cast("int")))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form: its cuts, and digests of the output and of the text restored from it."""
    return (fill_in_middle(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components of all, one row for each vector and component."""
    rows = whiten(read_table(spark, data_dir, "embeddings"), components=32)
    of_component = lambda name: F.get(name, F.col("at"))
    return (rows.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    of_component("explained").alias("explained"), "identity_error"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a WARC record, listed from the archive's files: size and digest of its payload, and the page that holds it for a revisit."""
    return (archive(read_table(spark, data_dir, "pages"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
