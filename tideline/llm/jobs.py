"""Jobs that run each corpus operator on a directory of tables with its production settings.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Every job
takes ``(spark, data_dir)`` and returns a compact report with texts and lists replaced by digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import byte_bpe
from tideline.llm.decontamination import find_contamination
from tideline.llm.jaccard_join import JaccardJoin
from tideline.llm.kneser_ney import fit_language_model
from tideline.llm.lexical_search import search
from tideline.llm.main_text import extract_main_text
from tideline.llm.neighbours import nearest_neighbours
from tideline.llm.periodic_runs import collapse_runs, most_repetitive_run
from tideline.llm.quality import fit_quality
from tideline.llm.secret_scan import RULES, TAGGER_KIND, fit_secret_scanner
from tideline.llm.simhash import SimHash
from tideline.llm.substring_dedup import remove_duplicate_substrings
from tideline.llm.toxicity import fit_toxicity

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Minimum scores for classifying a document as toxic or as high quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# One in N documents is held out when training the classifiers and the language model.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# Vectors whose id is a multiple of this are used as queries.
QUERY_STRIDE = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag holdout documents by the CRC32 of their id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its cluster at 75% Jaccard similarity."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).classes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _predictions(model.score(docs), TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report words removed and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with ten-word benchmark passages and the items matched."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(
        docs, byte_bpe.resolve_rank_file(VOCABULARY_FILE)
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        _list_digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    def count_spans(kind: str) -> Column:
        return _count(F.filter("spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    pattern_matches = F.filter("spans", lambda span: span.kind != TAGGER_KIND)
    scan_results = fit_secret_scanner(docs).scan(docs)
    return scan_results.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        _list_digest(format_spans(pattern_matches)).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of every twentieth embedding by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_blocks", "n_marked_blocks"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _predictions(model.score(docs), QUALITY_THRESHOLD)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a corpus trigram model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents per benchmark item by BM25, to surface possible paraphrases."""
    return search(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def looping_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutively repeated word sequences, which are common in spam and generated text."""
    return summarize_periodic_runs(read_corpus_table(spark, data_dir, "documents"))


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its most repetitive run and two digests.

    The digests cover the list of runs and the text after collapsing each run to a single period.
    """
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    top_run = F.col("top")
    collapsed = collapse_runs(docs).withColumn("top", most_repetitive_run("runs"))
    return collapsed.select(
        "doc_id",
        _count("runs").alias("n_runs"),
        "top.*",
        F.call_function("div", 1000 * top_run.length, top_run.period).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its cluster at a Hamming distance of at most 3."""
    clusters = SimHash(read_corpus_table(spark, data_dir, "documents")).classes()
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def _list_digest(array_col: Column) -> Column:
    return F.sha2(F.array_join(array_col, ","), 256)
