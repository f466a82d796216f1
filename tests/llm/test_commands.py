"""End-to-end tests for the corpus CLI commands. All pages and documents are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import corpus, table
from tocsin.llm import cli
from tocsin.llm.queries import PIECE_MODEL_FILE, tokenizer_path


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a CLI command with input and output folders under ``tmp_path``."""
    monkeypatch.setattr(cli, "get_session", lambda name: spark)

    def run_command(command, source, target, *options):
        path_args = [
            "--input",
            str(tmp_path / source),
            "--output",
            str(tmp_path / target),
        ]
        cli.main([command, *path_args, *options])
        return str(tmp_path / target)

    return run_command


def test_archive_and_unarchive_round_trip(spark, tmp_path, run):
    pages_df = table(
        spark, "page_id long, url string, html string", [(1, "x:y", "<p>é</p>")]
    )
    pages_df.write.parquet(str(tmp_path / "pages"))
    run("archive", "pages", "archives", "--level", "3")
    records_df = spark.read.parquet(run("unarchive", "archives", "records"))
    assert collect_sorted_tuples(records_df, "page_id", "payload") == [
        (1, "<p>é</p>".encode())
    ]


def test_encode_decode_round_trips_and_rejects_existing_output(spark, tmp_path, run):
    corpus(spark, ["two words"]).write.parquet(str(tmp_path / "docs"))
    model_args = ("--model", tokenizer_path(PIECE_MODEL_FILE))
    run("encode", "docs", "ids", *model_args)
    decoded_df = spark.read.parquet(run("decode", "ids", "texts", *model_args))
    assert collect_sorted_tuples(decoded_df, "decoded") == [("two words",)]
    with pytest.raises(AnalysisException, match="already exists"):
        run("encode", "docs", "ids", *model_args)


def test_forwards_extra_table_and_option_to_operator(spark, tmp_path, run):
    vectors_path = str(tmp_path / "vectors")
    rows = [(1, [1, 0]), (2, [2, 1]), (3, [0, 5])]
    table(spark, "vec_id long, embedding array<long>", rows).write.parquet(vectors_path)
    hits_df = spark.read.parquet(
        run("search", "vectors", "hits", "--queries", vectors_path, "--k", "1")
    )
    assert collect_sorted_tuples(hits_df) == [(1, 1, 2, 2), (2, 1, 3, 5), (3, 1, 2, 5)]


def test_fails_fast_on_missing_path_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["flag-contamination", "--input", "docs", "--output", "flagged"])
    assert "required: --benchmark" in capsys.readouterr().err
