"""Entry points ``(spark, data_dir)`` that run each corpus operator on its full input table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmeter.llm import (
    jaccard_join,
    licenses,
    main_text,
    mixing,
    packing,
    personal_data,
    quality_rules,
    quality_votes,
    tokens,
    url_filter,
    vector_search,
)
from tokenmeter.llm.frames import read
from tokenmeter.llm.labels import is_held_out
from tokenmeter.llm.personal_data_labelers import CERTAIN_KINDS
from tokenmeter.llm.url_filter import SiteRule

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

# Default site rules.
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for training, excluding the held-out set."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    documents = read(spark, data_dir, "documents")
    model = quality_votes.fit_knn_model(documents, training_labels(spark, data_dir))
    scored = quality_votes.score_quality(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(read(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    pieces = checksummed_pieces(read(spark, data_dir, "documents"), tokenizer_file)
    return packing.pack_pieces(pieces.drop("ids"))


def checksummed_pieces(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add ``ids_crc32``, the checksum of each piece's ids."""
    pieces = tokens.tokenize_into_pieces(
        documents, tokenizer_file or tokens.get_default_tokenizer_path()
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the similarity score of its best match.

    The baseline columns cover only exact matches of the three main license family names.
    """
    with_notices = licenses.find_notices(read(spark, data_dir, "documents"))
    family_phrases = [notice.phrase for notice in licenses.FAMILY_NOTICES]
    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(family_phrases),
    )
    similarities = F.transform(
        "notices", lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    return with_notices.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        _distinct_labels(base_notices).alias("base_labels"),
        _distinct_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    documents = read(spark, data_dir, "documents")
    model = personal_data.fit_span_classifier(documents)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return personal_data.find_personal_data(documents, model).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS),
        F.sha2(_format_spans(certain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned rules."""
    documents = read(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(documents, training_labels(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.apply_rules(documents, rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_block_classifier(pages)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return the word count each document contributes to a weighted mix the size of the corpus."""
    sizes = mixing.compute_document_sizes(read(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, weights))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mixing.with_copies(sizes, plan)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` inner-product matches of each vector with an id divisible by ``every``."""
    vectors = vector_search.quantize_embeddings(read(spark, data_dir, "embeddings"))
    index = vector_search.build_vector_index(vectors)
    return vector_search.search_top_k(
        vectors.filter(F.col("vec_id") % every == 0), index, k
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, site_rules: Sequence[SiteRule] = SITE_RULES
) -> DataFrame:
    """Allow or block each page by site rules, falling back to rules mined from their matches."""
    pages = read(spark, data_dir, "pages")
    mined_rules = url_filter.mine_rule_table(
        url_filter.apply_site_rules(pages, site_rules)
    )
    classified = url_filter.classify_urls(pages, site_rules, mined_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def _distinct_labels(notices: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = F.transform(
        spans,
        lambda span: F.concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")
