"""Tests for invalid UTF-8, as found in web crawls. The input bytes are intentionally malformed."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tokenmeter.llm.licenses import find_notices
from tokenmeter.llm.main_text import extract_main_text
from tokenmeter.llm.personal_data import fit_span_classifier, mask_personal_data
from tokenmeter.llm.quality_rules import apply_rules
from tokenmeter.llm.quality_votes import fit_knn_model, score_quality
from tokenmeter.llm.queries import checksummed_pieces
from tokenmeter.llm.shingles import summarize_shingle_sets

INVALID_UTF8 = b"<article>caf\xe9 \xff MIT license a@b.example \xf0\x9f"

OPERATORS = {
    "votes": lambda df: score_quality(df, fit_knn_model(df, df)).select("score"),
    "rules": lambda df: apply_rules(df, []).select("n_words", "word_chars"),
    "shingles": lambda df: summarize_shingle_sets(df, 5),
    "tokens": checksummed_pieces,
    "licenses": lambda df: find_notices(df).select("notices.start"),
    "pages": lambda df: extract_main_text(df).select("text"),
    "masks": lambda df: mask_personal_data(df, fit_span_classifier(df)).select("text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_treats_invalid_utf8_as_replacement_characters(spark, name):
    def run_operator(content: bytes) -> list[tuple]:
        text = F.lit(content).cast("string")
        columns = {
            "doc_id": F.col("id"),
            "quality": F.lit(1),
            "text": text,
            "html": text,
        }
        return collect_sorted_rows(
            OPERATORS[name](spark.range(1, numPartitions=1).withColumns(columns))
        )

    assert run_operator(INVALID_UTF8) == run_operator(
        INVALID_UTF8.decode(errors="replace").encode()
    )
