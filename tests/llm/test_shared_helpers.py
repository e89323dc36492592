import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from macroseries.llm.buffers import byte_view, split_words, iter_row_slices
from macroseries.llm.corpus import sample_by_hash
from macroseries.llm.links import union_components
from macroseries.llm.scratch import ScratchSpace
from tests.llm.corpora import reference_components, deterministic_settings
from tests.support import local_path, tuples


def test_scratch_tables_use_checkpoint_dir_and_preserve_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    scratch = ScratchSpace(spark, "job")
    assert scratch.store("numbers", spark.range(5).distinct()).count() == 5
    assert spark.conf.get(config_key) == original_value
    table_dir = local_path(scratch.folder("numbers"))
    assert table_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    scratch.drop("numbers")
    assert not table_dir.exists()
    with pytest.raises(KeyError):
        scratch.drop("..")


@pytest.mark.parametrize("rows", [0, 30, 10_000])
def test_hash_sample_is_bounded_and_independent_of_partitioning(spark, rows):
    input_dfs = [spark.range(rows, numPartitions=count) for count in (1, 7)]
    first, second = (tuples(sample_by_hash(df, "id", 50)) for df in input_dfs)
    assert first == second
    assert len(first) == min(rows, 50)


@deterministic_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_row_slices_cover_every_row_once_within_size_limit(lengths, limit):
    slices = list(iter_row_slices(np.array(lengths, int), limit))
    assert [n for s in slices for n in range(s.start, s.stop)] == list(
        range(len(lengths))
    )
    assert all(sum(lengths[s][:-1]) < limit for s in slices)


def test_split_words_respects_text_boundaries_in_sliced_array():
    texts = pa.array([b"unused", b"a b", b"", b"c", b" d"])[1:]
    words, offsets = split_words(texts, lambda data: data == ord(" "))
    assert (words.to_pylist(), offsets.tolist()) == (
        [b"a", b" b", b"c", b" d"],
        [0, 2, 2, 3, 4],
    )
    assert byte_view(words)[0].tobytes() == b"a bc d"


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_in_two_batches_labels_components_by_minimum_node(edges):
    roots = np.arange(20)
    endpoints = np.array(edges, int).reshape(-1, 2)
    for batch in (endpoints[::2], endpoints[1::2]):
        union_components(roots, *batch.T)
    assert dict(enumerate(roots)) == reference_components(range(20), edges)
