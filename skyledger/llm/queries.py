"""Report queries that apply the corpus operators to the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    language_model,
    neighbours,
    packing,
    periodic_runs,
    quality,
    secret_scan,
    simhash,
    token_files,
    tokens,
    toxicity,
    warc,
)
from skyledger.session import make_run_path
from skyledger.sources.tables import spread


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    score = toxicity.toxicity_score(
        spark, train_toxicity_model(spark, data_dir), F.col("text")
    )
    return (
        _documents(spark, data_dir)
        .select("doc_id", _is_held_out(3).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of up to 2048 tokens and return each chunk's position."""
    encoder = tokens.HuggingFaceEncoder(tokens.Vocabulary())
    return packing.pack_documents(
        _documents(spark, data_dir), encoder, capacity=2048, end_id=0
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""
    docs = _documents(spark, data_dir)
    scanner = secret_scan.train(secret_scan.generate_labelled_samples(docs))
    detected_spans = secret_scan.find_secret_spans(spark, scanner, F.col("text"))

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    pattern_spans = F.filter("found", lambda span: span.kind != secret_scan.RANDOM_KIND)
    return docs.select("doc_id", detected_spans.alias("found")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, up to whitespace differences."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest embeddings by cosine similarity for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    vocabulary = tokens.Vocabulary()
    encoded_df = bpe.encode(_documents(spark, data_dir), vocabulary).withColumns(
        {"n_tokens": tokens.token_count("ids"), "ids_sha256": F.sha2("ids", 256)}
    )
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids as one compressed stream and read each document back."""
    files = token_files.TokenFiles(spark, output_dir or make_run_path(spark, "tokens"))
    encoder = tokens.HuggingFaceEncoder(tokens.Vocabulary())
    files.write(read_table(spark, data_dir, "documents"), encoder, end_id=2)
    return files.read().select(
        "doc_id",
        "start",
        tokens.token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained with a fifth held out."""
    docs = _documents(spark, data_dir)
    model = language_model.train(docs.filter(~_is_held_out(5)), order=2)
    return language_model.score(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, with revisit records for duplicate payloads, and read them back."""
    archive = warc.WarcArchive(spark, output_dir or make_run_path(spark, "warc"))
    archive.write(
        spread(read_table(spark, data_dir, "pages"), "page_id"), min_revisit_bytes=100
    )
    return archive.read().select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster's first document, linking at Hamming distance <= 3."""
    clusters_df = simhash.find_near_duplicates(
        _documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeating_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic run count, most repetitive run and collapsed-text digest."""
    return summarize_runs(_documents(spark, data_dir))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each row's run count, most repetitive run, and digests of its runs and collapsed text.

    Ties are broken by earliest start, then shortest period. The columns for the most repetitive run
    are null if the row has no runs.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run.start, run.length, run.period)

    result = periodic_runs.find_runs(docs["text"], periodic_runs.RunThresholds(24, 3))
    summary_df = docs.select("doc_id", result.alias("found")).select(
        "doc_id",
        F.size("found.runs").cast("bigint").alias("n_runs"),
        F.aggregate("found.runs", F.get("found.runs", 0), pick_more_repetitive).alias(
            "best"
        ),
        F.sha2(F.array_join(F.transform("found.runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
    return summary_df.selectExpr(
        "doc_id",
        "n_runs",
        "best.*",
        "1000 * best.length DIV best.period AS exponent_milli",
        "runs_sha256",
        "collapsed_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five standard filters remove per language at each step of all 120 orderings."""
    docs = spread(read_table(spark, data_dir, "documents"), "doc_id")
    filter_results_df = filter_audit.with_labels(
        filter_audit.evaluate_standard_filters(docs, part="lang"),
        read_table(spark, data_dir, "labels"),
    )
    return filter_audit.audit_filters(
        filter_results_df, filter_audit.STANDARD_FILTERS, filter_audit.STANDARD_LABELS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on positives not held out."""
    held_out = _is_held_out(5, fold=0)
    trusted_df = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    features_df = quality.extract_features(_documents(spark, data_dir))
    return (
        quality.scores(features_df, quality.train(features_df, trusted_df))
        .select("doc_id", held_out.alias("held_out"), "score")
        .withColumn(
            "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
        )
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out(num_folds: int, fold: int = 1) -> Column:
    """Return whether a document hashes to the evaluation ``fold`` out of ``num_folds``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
