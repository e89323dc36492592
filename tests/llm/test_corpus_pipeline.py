"""The toxic text and the credential in these tests are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from macroseries.llm.queries import PACKING_TOKENIZER
from macroseries.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.support import arrow_table, make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def with_doc_metadata(texts):
    return [(doc_id, text, None, "made up", len(text or "")) for doc_id, text in texts]


def write_corpus(folder, texts, labels):
    pq.write_table(
        arrow_table(with_doc_metadata(texts), SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        arrow_table(labels, "doc_id bigint, toxic int"), folder / "labels.parquet"
    )
    return str(folder)


def test_packed_tokens_reflect_filtering_deduplication_and_redaction(spark, tmp_path):
    clean = {n: generate_text(n, 120) for n in range(60)}
    toxic = {n: f"dolt {generate_text(n, 100)} oaf" for n in range(100, 120)}
    injected = {
        200: f"{generate_text(200, 80)} D0LT, 0af!",
        201: clean[1],
        202: clean[2].replace(" ", "\n").replace("th", "TH"),
        203: f"Before|{clean[3][50:500]}|after",
        204: "Use password=madeUpForThisTest1 today",
    }
    labels = [(n, int(n in toxic)) for n in [*clean, *toxic]]
    data_dir = write_corpus(tmp_path, (clean | toxic | injected).items(), labels)
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean | {203: "Before||after", 204: "Use password=[SECRET] today"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)]),
        (None, "no id"),
        (4, "one"),
        (None, None),
    ]
    conflicting_columns = [
        "score",
        "fingerprint",
        "kept",
        "removed",
        "secrets",
        "ids",
        "count",
        "row",
    ]
    docs = with_extra_columns(
        make_df(spark, with_doc_metadata(texts), SCHEMA), *conflicting_columns
    )
    result = stage(spark, docs, write_corpus(tmp_path, texts, []))
    assert name == "packing" or result.dtypes == docs.dtypes
    assert {row.doc_id for row in result.collect()} >= {None, 0, *range(4, 11)}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
