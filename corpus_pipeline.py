"""Five-stage pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the ``documents`` schema. Extra input columns are ignored, and empty input produces
empty output. To run the full pipeline and write the result:

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--stages STAGE_FOLDER]

With ``--stages``, each stage is checkpointed to that folder so an interrupted run can be resumed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tocsin.llm.boilerplate import remove_boilerplate
from tocsin.llm.decontamination import flag_contamination
from tocsin.llm.language import fit_language_model, identify_language
from tocsin.llm.near_duplicates import drop_near_duplicates
from tocsin.llm.piece_model import load_piece_model
from tocsin.llm.pieces import encode_and_decode
from tocsin.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from tocsin.scratch import create_scratch_folder, short_lived_scratch
from tocsin.session import get_session
from tocsin.sources import files
from tocsin.sources.tables import load_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the labelled languages.

    Null texts, texts with no letters and ambiguous texts are dropped. A null ``lang`` is filled
    with the prediction. If there are no labels to train on, every text with a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    return (
        identify_language(docs, model)
        .filter(~col("ambiguous"))
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and drop documents that contain only boilerplate.

    Duplicate pages are counted once so that the next stage can still keep one copy. Null and empty
    texts pass through. ``n_chars`` is recomputed from the cleaned text.
    """
    return (
        remove_boilerplate(docs, count_copies=False)
        .filter((col("n_lines_removed") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id``. Null texts pass through."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table. Null texts pass through."""
    flagged_df = flag_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ``ids``. Null and empty texts produce no tokens.

    ``round_trips`` is true if decoding the ids reproduces the original text.
    """
    model = load_piece_model(tokenizer_path(PIECE_MODEL_FILE))
    return encode_and_decode(docs, model).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str, home: str) -> DataFrame:
    """Run each stage that has no checkpoint under ``home`` and return the final output.

    Checkpoints are written atomically, so a failed run resumes at the stage that failed. They are
    only valid for one input: use a separate ``home`` folder for each set of documents.
    """
    docs = load_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        checkpoint_path = f"{home}/{stage_name}"
        if not files.exists(spark, checkpoint_path):
            with short_lived_scratch():
                files.write_atomically(stage(spark, docs, sf_dir), checkpoint_path)
        docs = spark.read.parquet(files.literal_glob(checkpoint_path))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage to a scratch folder."""
    return run_pipeline(spark, sf_dir, create_scratch_folder(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result, to continue from"
    )
    arguments = parser.parse_args()
    session = get_session("corpus-pipeline")
    stages = arguments.stages or create_scratch_folder(session, "corpus")
    run_pipeline(session, arguments.data, stages).write.parquet(arguments.output)
