"""Tests for each pipeline stage on a corpus with injected cases. All personal data is synthetic."""

import zlib
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_document_table,
    make_near_duplicate,
    make_labelled_texts,
    prose,
    table,
    write_corpus,
)
from tokenmeter.llm.frames import limit_arrow_batch_size
from tokenmeter.llm.tokens import get_default_tokenizer_path

TEXTS, GRADES = make_labelled_texts(240)
GOOD_DOC_IDS = {doc_id for doc_id, quality in GRADES if quality}

INJECTED_DOCUMENTS = [
    (1000, TEXTS[1]),
    (1001, make_near_duplicate(TEXTS[85], 1, 1)),
    (1002, f"{prose(1002)} ann.lee@mail.example {prose(1003)}"),
    *[(1004, prose(1004, 9000))] * 2,
    (1005, None),
    (1006, ""),
    (None, prose(1007)),
]

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "component_id",
    "spans",
    "copies",
    "size",
    "piece",
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sources = ["hot", "hot", "hot", "hot", "small", None]
    rows = [
        (*row, sources[n % 6])
        for n, row in enumerate([*TEXTS.items(), *INJECTED_DOCUMENTS])
    ]
    documents = make_document_table(rows)
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.array(["theirs"] * len(rows)))
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        folder, documents=documents, labels=table(LABELS_SCHEMA, GRADES)
    )


@pytest.fixture(scope="module")
def after(spark, data_dir, tmp_path_factory):
    """Run the pipeline and return each stage's output DataFrame, keyed by stage name."""
    folder = str(tmp_path_factory.mktemp("stages"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "new_run_folder", lambda _: folder)
        corpus_pipeline.run(spark, data_dir)
    return {
        name: spark.read.parquet(f"{folder}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    }


def test_drops_only_low_quality_documents_including_unlabelled(after):
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(after["quality_classifier"], "doc_id")
    }
    assert any(
        zlib.crc32(str(n).encode()) % 3 == 1 for n in TEXTS.keys() - GOOD_DOC_IDS
    )
    assert retained_ids == GOOD_DOC_IDS | {doc_id for doc_id, _ in INJECTED_DOCUMENTS}


def test_deduplication_keeps_one_document_per_group(after):
    retained_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(after["jaccard_join"], "doc_id")
    ]
    assert retained_ids == [None, *sorted(GOOD_DOC_IDS), 1002, 1004, 1005, 1006]


def test_masking_changes_only_personal_data(after):
    original, masked = (
        set(collect_sorted_rows(after[name]))
        for name in ("jaccard_join", "personal_data")
    )
    ((doc_id, text, _, _, n_chars, *_),) = masked - original
    assert (doc_id, text, n_chars) == (
        1002,
        f"{prose(1002)} [EMAIL] {prose(1003)}",
        len(text),
    )
    assert len(masked) == len(original)


def test_mixing_resamples_whole_rows_to_approximate_targets(after):
    def count_words_by_source(stage: str) -> Counter:
        rows = collect_sorted_rows(after[stage], "source", "text")
        return Counter(
            source for source, text in rows for _ in brute_force.split_words(text)
        )

    assert set(collect_sorted_rows(after["source_mixing"])) < set(
        collect_sorted_rows(after["personal_data"])
    )
    targets = brute_force.compute_mix_targets(count_words_by_source("personal_data"))
    assert count_words_by_source("source_mixing") == pytest.approx(targets, rel=0.35)


def test_every_mixed_row_is_packed(after):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    mixed = collect_sorted_rows(after["source_mixing"], "doc_id", "text")
    packed = collect_sorted_rows(
        after["best_fit_packing"], "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert Counter(packed) == Counter(
        (doc_id, *piece)
        for doc_id, text in mixed
        for piece in brute_force.split_token_pieces(tokenizer, text)
    )


def test_stages_before_packing_preserve_input_columns(spark, data_dir, after):
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        assert after[name].dtypes == input_dtypes
        assert set(collect_sorted_rows(after[name], *CONFLICTING_COLUMNS)) == {
            ("theirs",) * len(CONFLICTING_COLUMNS)
        }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=make_document_table([]), labels=table(LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)) == []


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "12m"
    session.conf.set(config_key, "1g")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1g"
