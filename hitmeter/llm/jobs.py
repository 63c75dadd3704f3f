"""Jobs that run each operator on a data directory with its production parameters.

The directory contains these tables as `<name>.parquet`:

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, plus 0/1 `quality` and `toxic` labels, for a subset of the documents
- `embeddings`: `vec_id`, `embedding`
- `pages`: `page_id`, `url`, `html`
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.llm.exact_search import exact_top_k
from hitmeter.llm.extraction import extract_articles, infer_wrappers
from hitmeter.llm.language_model import score_texts
from hitmeter.llm.mixing import SourceMixer
from hitmeter.llm.near_duplicates import NearDuplicates
from hitmeter.llm.packing import build_document_examples, pack_examples
from hitmeter.llm.permutation_index import PermutationIndex
from hitmeter.llm.quality import ByteConvNet
from hitmeter.llm.toxicity import ToxicityModel
from hitmeter.llm.url_filter import (
    Rule,
    evaluate_url_rules,
    sort_longest_first,
    url_host,
    url_path,
)
from hitmeter.llm.vectors import is_finite

# Classifier scores at or above this threshold are predicted positive.
THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)

SITE_RULES = (
    Rule.site("allow", "org/"),
    Rule.site("block", "example.org/es/"),
    Rule.site("block", "example.org/en/1"),
    Rule.site("allow", "com/fr/"),
    Rule.site("block", "com/de/"),
)
# Hostname patterns that indicate gambling, pharma spam, pornography, ads or link farms.
SPAM_HOSTS = (
    "*casino**",
    "*-bets.**",
    "*-pills.**",
    "*.adult-x**",
    "*porn**",
    "*.ads.**",
    "*.ads-**",
    "*.spam-**",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns a row to `fold`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train the quality classifier, holding out the labels in the first of five folds."""
    return ByteConvNet.fit(
        *_load_training_tables(spark, data_dir, "quality", in_fold(5, 0))
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out the labels in the third of four folds."""
    return ToxicityModel.fit(
        *_load_training_tables(spark, data_dir, "toxic", in_fold(4, 2))
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/1024 and find the top 10 inner products for every 100th."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.when(F.forall("embedding", is_finite), quantized).alias("embedding")
    )
    return exact_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find 20 approximate nearest neighbours for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with checksums."""
    pieces = pack_examples(
        build_document_examples(read_table(spark, data_dir, "documents"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, flagging those whose labels were held out."""
    return _classify_documents(
        spark, data_dir, train_quality_model(spark, data_dir), in_fold(5, 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, flagging those whose labels were held out."""
    return _classify_documents(
        spark, data_dir, train_toxicity_model(spark, data_dir), in_fold(4, 2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document word counts for a weighted source mix the same size as the corpus."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    return mixer.plan(mixer.cyclic_weights(SOURCE_WEIGHTS))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each host's wrappers from its pages and extract every page's main text."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_articles(pages, infer_wrappers(pages)).select(
        "page_id", "url", "text"
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching site rule, falling back to spam patterns."""
    rules = [
        *sort_longest_first(SITE_RULES),
        *(Rule.wildcard("block", glob) for glob in SPAM_HOSTS),
    ]
    matched_rule = F.col("judged.rule")
    is_spam_match = matched_rule.isin(*SPAM_HOSTS)
    return (
        read_table(spark, data_dir, "pages")
        .select("page_id", "url", evaluate_url_rules("url", rules).alias("judged"))
        .select(
            "page_id",
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            F.when(~is_spam_match, matched_rule).alias("rule"),
            "judged.verdict",
            F.when(is_spam_match, matched_rule).alias("spam_pattern"),
        )
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return NearDuplicates(read_table(spark, data_dir, "documents")).classes()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on all but the third of seven folds."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), trains=~in_fold(7, 2)
    )
    return scores.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def _load_training_tables(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    documents = read_table(spark, data_dir, "documents")
    return documents, labels.select("doc_id", F.col(label_col).alias("label"))


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    model: ByteConvNet | ToxicityModel,
    held_out: Column,
) -> DataFrame:
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
        )
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )
