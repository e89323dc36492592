"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve the documents' column names and order. Null text is treated as empty, and every
stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.corpus import read_corpus_table
from macroseries.llm.packing import pack_documents
from macroseries.llm.queries import PACKING_TOKENIZER, learn_toxic_lexicon
from macroseries.llm.repeats import remove_repeats
from macroseries.llm.scratch import ScratchSpace
from macroseries.llm.secret_scan import redact_secrets
from macroseries.llm.simhash import drop_near_duplicates
from macroseries.llm.token_ids import resolve_tokenizer_path
from macroseries.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon learned from the labelled documents in `sf_dir`.

    Rows are classified by text only, regardless of id. If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, learn_toxic_lexicon(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one lowest-id row per SimHash group and all null-id rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a lower id.

    Rows that become empty are dropped. Rows with a null id keep their text.
    """
    return remove_repeats(docs, min_bytes=50)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, regardless of id."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return chunks with token ids and a checksum."""
    chunks_df = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeats),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    scratch = ScratchSpace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(name, stage(spark, docs, sf_dir))
    return docs
