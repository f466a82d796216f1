"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.builders import collect_sorted_tuples
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    corpus,
    generate_text,
    read_document_texts,
    table,
    with_clashing_columns,
)
from tocsin.llm import pieces
from tocsin.llm.piece_model import load_piece_model
from tocsin.llm.pieces import (
    BacktrackingEncoder,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from tocsin.llm.queries import PIECE_MODEL_FILE, piece_round_trips, tokenizer_path


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_random_piece_sequences_matches_library(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_MOST_REMEMBERED", 500)
    monkeypatch.setattr(pieces, "_CHARACTERS_UNTIL_FORGETTING", 50_000)
    rng = random.Random(0)
    encoder = BacktrackingEncoder(model)
    vocab = list(model.ids)
    pools = [
        vocab,
        vocab[:300],
        [" ", "  ", "a", "=", "-", "*", ".", "\n", "\r", "🙂", "\U0001d11e"],
    ]
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 30))) for pool in pools * 1500]
    for text in [*vocab, *texts]:
        assert encoder.encode(text).tolist() == library.encode(text), repr(text)


def in_two_steps(docs, model):
    return decode_pieces(encode_pieces(docs, model), model)


@pytest.mark.parametrize("there_and_back", [in_two_steps, encode_and_decode])
def test_round_trip_handles_edge_case_long_and_duplicate_texts(
    spark, model, library, there_and_back
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "".join(generate_text(2, 20_000).split()),
    ]
    docs = with_clashing_columns(corpus(spark, texts))
    result = there_and_back(docs.selectExpr("*", "0 AS ids"), model)
    assert result.columns == [*docs.columns, "ids", "decoded"]
    expected = [library.encode(text or "") for text in texts]
    assert collect_sorted_tuples(result, "doc_id", "ids", "decoded") == [
        (doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(expected)
    ]


def test_decoding_random_ids_matches_library(spark, model, library):
    rng = random.Random(1)
    pool = [
        0,
        1,
        2,
        *library.encode("  a 🙂\U0001d11eé b"),
        *(model.byte_ids[b] for b in b" \xff"),
    ]
    id_lists = [rng.choices(pool, k=rng.randint(1, 7)) for _ in range(5000)]
    df = table(spark, "doc_id long, ids array<int>", enumerate(id_lists))
    assert collect_column_by_id(decode_pieces(df, model), "decoded") == library.decode(
        id_lists
    )


def test_decodes_missing_and_out_of_vocabulary_ids(spark, model, library):
    df = table(
        spark, "doc_id long, ids array<long>", enumerate([None, [], [None, -1, 2**40]])
    )
    unknown_text = library.decode([library.unk_id()] * 3)
    assert collect_column_by_id(decode_pieces(df, model), "decoded") == [
        "",
        "",
        unknown_text,
    ]


def test_handles_invalid_utf8_and_empty_input(spark, model, library):
    # Deliberately corrupt: the second byte is not valid UTF-8.
    corrupt_df = spark.sql(
        "SELECT CAST(NULL AS BIGINT) AS doc_id, CAST(X'61FF' AS STRING) AS text"
    )
    assert collect_column_by_id(encode_pieces(corrupt_df, model), "ids") == [
        library.encode("a\ufffd")
    ]
    assert decode_pieces(encode_pieces(corpus(spark, []), model), model).isEmpty()


def test_encodes_stored_corpus_without_shuffle(spark, data_dir, library):
    result = piece_round_trips(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert collect_sorted_tuples(result) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in enumerate(library.encode(read_document_texts(data_dir)))
    ]


def test_rejects_non_bpe_model(tmp_path):
    content = Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    proto = sentencepiece_model_pb2.ModelProto.FromString(content)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="not a BPE model"):
        load_piece_model(str(tmp_path / "other.model"))
