"""Convert raw documents into packed training sequences using five ``tokenmeter.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
See each operator for how it handles null and empty texts, duplicate rows and extra columns.
Every stage accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmeter.llm import (
    jaccard_join,
    mixing,
    packing,
    personal_data,
    quality_votes,
    queries,
)
from tokenmeter.llm.frames import limit_arrow_batch_size, read
from tokenmeter.session import build_session
from tokenmeter.sources.folders import new_run_folder
from tokenmeter.sources.sinks import write_new_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that a k-NN classifier predicts to be low quality."""
    limit_arrow_batch_size(spark)
    model = quality_votes.fit_knn_model(docs, queries.training_labels(spark, sf_dir))
    return quality_votes.keep_good_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars`` if present."""
    masked_df = personal_data.mask_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents by source weight. Upsampled rows keep their ``doc_id``."""
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS)
    )
    return mixing.mix_sources(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its pieces, with their ``ids``, into 4,096-token sequences.

    ``packing.assemble_sequences`` turns the result into one row per sequence.
    """
    limit_arrow_batch_size(spark)
    packed_df = packing.pack_pieces(queries.checksummed_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    run_folder = new_run_folder(spark)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_folder}/{name}")
        docs = spark.read.parquet(f"{run_folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder or table:<name>")
    args = parser.parse_args()
    packed_df = run(build_session(), args.tables)
    write_new_table(packing.assemble_sequences(packed_df), args.output)


if __name__ == "__main__":
    main()
