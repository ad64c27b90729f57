"""Queries that run the corpus operators on a directory of tables and return one row per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import toxicity
from millrace.llm.decontamination import Benchmark
from millrace.llm.labels import is_held_out, training_labels
from millrace.llm.line_dedup import remove_boilerplate
from millrace.llm.mixing import Mixture
from millrace.llm.pii import PiiTagger
from millrace.llm.pii_patterns import PII_TYPES
from millrace.llm.quality_classifier import QualityClassifier
from millrace.llm.quality_rules import learn_rules
from millrace.llm.simhash import find_near_duplicate_groups
from millrace.llm.statistics import with_statistics
from millrace.llm.token_store import TokenStore
from millrace.sources.tables import read_table
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize, scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
WORD_BUDGET = 1.5

_MIN_SPLIT_BYTES = 4 << 20


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to ORC, then read back its position, length and checksum."""
    return write_tokens(_read_texts(spark, data_dir)).checksums()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and matched lexicon terms."""
    docs = _read_texts(spark, data_dir)
    scored_docs = toxicity.ToxicityModel.fit(
        docs, read_training_labels(spark, data_dir, "toxic")
    ).score(docs)
    terms = F.array_join(F.sort_array(F.array_distinct("matches.term")), ",")
    return scored_docs.select(
        *_prediction_columns(toxicity.THRESHOLD), terms.alias("terms")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, whether it is kept, and the learned rule that rejects it, if any."""
    statistics = _materialize_statistics(spark, data_dir)
    rules = learn_rules(statistics, read_training_labels(spark, data_dir, "quality"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rules.apply(statistics).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document."""
    return remove_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_removed"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of 4.
    """
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    statistics = _materialize_statistics(spark, data_dir)
    classifier = QualityClassifier.fit(
        statistics, read_training_labels(spark, data_dir, "quality")
    )
    return classifier.score(statistics).select(*_prediction_columns(QUALITY_THRESHOLD))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words, and a count and digest of matched items."""
    overlap = Benchmark(read_table(spark, data_dir, "benchmark")).overlap(
        _read_texts(spark, data_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return plan_mix(read_documents(spark, data_dir)).report()


def personal_data_report(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, and all spans as ``kind:start:end``."""
    tagged_docs = PiiTagger.fit(examples).find(docs.select("doc_id", "text"))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return tagged_docs.select(
        "doc_id",
        *map(count_matches, PII_TYPES),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give each core an input split."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, data_dir).size_of("documents.parquet")
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def read_training_labels(
    spark: SparkSession, data_dir: str, label_name: str
) -> DataFrame:
    return training_labels(read_table(spark, data_dir, "labels"), label_name)


def plan_mix(docs: DataFrame) -> Mixture:
    return Mixture.plan(docs, SOURCE_WEIGHTS, WORD_BUDGET)


def write_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Tokenize the documents and write them to a token store.

    ``output_dir`` defaults to a scratch directory that lasts until the application ends. ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return TokenStore.write(
        docs,
        output_dir or scratch_path(docs.sparkSession, "tokens"),
        tokenizer_file,
        EOS_TOKEN_ID,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _materialize_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the document statistics so that training and scoring share a single scan of the text."""
    return materialize(with_statistics(_read_texts(spark, data_dir)).drop("text"))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        is_held_out().alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
