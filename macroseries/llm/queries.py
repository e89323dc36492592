"""Queries that run the operators with default settings on the full tables in a data directory.

Each query takes a Spark session and the directory, and reports on every row. Large outputs are
reduced to digests, which are enough to compare runs; the operators themselves return texts, ids
and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.corpus import document_id, read_corpus_table, text_or_empty
from macroseries.llm.embedding_dedup import group_near_vectors
from macroseries.llm.packing import pack_documents
from macroseries.llm.piece_coding import encode_pieces
from macroseries.llm.piece_model import PieceModel
from macroseries.llm.quality_filter import score_quality
from macroseries.llm.repeats import with_repeated_spans
from macroseries.llm.simhash import group_near_duplicates
from macroseries.llm.token_ids import resolve_tokenizer_path
from macroseries.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, score_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_toxic_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return Lexicon.learn(_read_texts(spark, data_dir), labels)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its group and its keep flag."""
    return group_near_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    encoded = encode_pieces(docs, model, decode=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, training on those labelled high quality."""
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted = labels.filter((F.col("quality") == 1) & ~is_held_out())
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), trusted)
    return scored.withColumn("held_out", is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on labels outside the holdout set."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), learn_toxic_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from earlier ones and hash the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return with_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in the packed 1,024-token sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(_read_texts(spark, data_dir), tokenizer_path).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance <= 2)."""
    hex_digest = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", hex_digest, "component_id"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(document_id(), "text")
