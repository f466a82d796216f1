"""Named queries that each run one corpus operator on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tocsin.llm.boilerplate import remove_boilerplate
from tocsin.llm.decontamination import flag_contamination
from tocsin.llm.language import fit_language_model, identify_language
from tocsin.llm.near_duplicates import classify_near_duplicates
from tocsin.llm.neighbours import quantize, top_inner_products
from tocsin.llm.piece_model import load_piece_model
from tocsin.llm.pieces import encode_and_decode
from tocsin.llm.repeats import remove_repeats
from tocsin.llm.texts import bytes_or_empty, join_lookup
from tocsin.llm.token_counts import count_tokens, load_tokenizer
from tocsin.llm.warc import read_warc, write_warc
from tocsin.scratch import materialize, create_scratch_folder
from tocsin.sources.tables import load_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
VECTOR_SCALE = 1024
PASSAGE_WORDS = 51


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and summarize each record, resolving revisit payloads."""
    folder = create_scratch_folder(spark, "warc")
    write_warc(load_table(spark, sf_dir, "pages"), folder)
    metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = materialize(
        read_warc(spark, folder).withColumns(metrics).drop("payload"), "records"
    )
    revisited_ids = records.select(col("refers_to").alias("record_id")).distinct()
    originals = records.join(revisited_ids, "record_id", "left_semi")
    originals = originals.select("record_id", "page_id", *metrics).distinct()
    joined, match_col = join_lookup(
        records, col("refers_to"), materialize(originals, "originals")
    )
    return joined.select(
        "page_id",
        *[coalesce(col(match_col)[name], name).alias(name) for name in metrics],
        "record_type",
        col(match_col)["page_id"].alias("refers_to"),
        "url",
    )


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that repeat on many pages of the same source."""
    cleaned = remove_boilerplate(load_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling clusters by their lowest ``doc_id``."""
    classified = classify_near_duplicates(load_table(spark, sf_dir, "documents"))
    return classified.select("doc_id", "class_id", "is_duplicate")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching benchmark items."""
    docs, benchmark = (
        load_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_windows", "reparameterised", "item_ids"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = load_table(spark, sf_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def piece_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of the decoded text."""
    model = load_piece_model(tokenizer_path(PIECE_MODEL_FILE))
    return encode_and_decode(load_table(spark, sf_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 400-byte substrings.

    The last two columns report repeated passages of over 50 words, whether removed or not.
    """
    docs = load_table(spark, sf_dir, "documents")
    n_bytes = length(bytes_or_empty("text")).cast("long")
    n_words = aggregate(
        "repeated_words",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(docs, report_words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("repeated_words") > 0).alias("has_repeated_passage"),
        n_words.alias("n_repeated_words"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding."""
    embeddings = load_table(spark, sf_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", quantize(col("embedding"), VECTOR_SCALE)
    )
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    tokenizer = load_tokenizer(tokenizer_path(BYTE_TOKENIZER_FILE))
    counts = count_tokens(load_table(spark, sf_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
