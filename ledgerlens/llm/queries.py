"""Each operator applied with production settings to a folder of corpus tables.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import archives, contamination, fingerprints, hosts, jaccard, language, personal, pieces, quality, tokens, toxicity
from ledgerlens.llm.labelled import labelled_sample, remainder
from ledgerlens.llm.storage import shared_folder

CONTEXT_TOKENS = 4096
QUALITY_SAMPLE = 2000
TOXICITY_SAMPLE = 1000
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_verdict(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    """Scores with whether the row's label was held out of training, and the 0/1 decision."""
    return scores.select(
        "doc_id", (remainder(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of a quarter of all ids are held out."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    training = remainder(F.col("doc_id"), 4) != 2
    model = quality.train(labelled_sample(documents, labels, "quality", training, QUALITY_SAMPLE))
    return with_verdict(quality.score_quality(documents, model), 4, 2, 0.7)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of all ids are held out."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    training = remainder(F.col("doc_id"), 5) != 0
    model = toxicity.train(labelled_sample(documents, labels, "toxic", training, TOXICITY_SAMPLE))
    return with_verdict(toxicity.score_toxicity(documents, model), 5, 0, 0.5)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; languages of a quarter of all ids are held out."""
    documents = table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    prototypes = language.learn_prototypes(documents.where(~held_out))
    judged = language.identify(documents.select("doc_id", "text"), prototypes)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_documents(table(spark, data_dir, "documents"), jaccard.Similarity(3, 90, 100))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items of which documents contain four fifths or more."""
    return contamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address. A page is bad if its own text is more likely than not toxic or of low quality.

    Both models learn from the labelled documents. A page without html has no outcome.
    """
    documents, labels, pages = (table(spark, data_dir, name) for name in ("documents", "labels", "pages"))
    sample = lambda label, size: labelled_sample(documents, labels, label, F.lit(True), size)
    texts = pages.where("html IS NOT NULL").select(F.col("page_id").alias("doc_id"), hosts.text_of(F.col("html")).alias("text"))
    texts = texts.withColumn("n_chars", F.length("text").cast("long"))
    poor = quality.score_quality(texts, quality.train(sample("quality", QUALITY_SAMPLE)))
    toxic = toxicity.score_toxicity(texts, toxicity.train(sample("toxic", TOXICITY_SAMPLE)))
    outcome = lambda scores, bad: scores.select(F.col("doc_id").alias("page_id"), bad.cast("int").alias("bad"))
    outcomes = outcome(poor, F.col("score") < 0.5).union(outcome(toxic, F.col("score") > 0.5))
    return hosts.judge_urls(pages, outcomes, URL_RULES)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document beside those of an edited version."""
    return fingerprints.fingerprint_versions(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digest of the strictly matched personal data of every document, and all selected spans."""
    found = personal.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, lambda k: k == F.lit(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(personal.described_spans(F.col("strict")), 256).alias("base_sha256"),
        personal.described_spans(F.col("spans")).alias("spans"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and index the captures. Pages carry no time, so they count as captured
    one second apart in the order of their ids."""
    captured = F.date_format(F.timestamp_seconds(F.lit(1_704_067_200) + F.col("page_id")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    index = archives.archive_pages(table(spark, data_dir, "pages").withColumn("captured_at", captured))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    documents = table(spark, data_dir, "documents").withColumn("original", F.xxhash64("text"))
    model = pieces.piece_table(spark, pieces.default_model())
    decoded = pieces.decode(pieces.encode(documents, model, "original"), model)
    return decoded.select("doc_id", "ids", F.when(F.col("ids").isNotNull(), F.xxhash64("text") == F.col("original")).alias("round_trip"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens.

    Counts are kept in the shared folder, so a later run encodes only texts that are new to it.
    """
    counted = tokens.count_tokens(
        table(spark, data_dir, "documents"), tokens.Tokenizer(pieces.default_model()), f"{shared_folder(spark)}/token-counts"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
