"""CLI for corpus processing. Each command reads ``--input`` and writes a new ``--output``.

Both are Parquet tables, except for the archive directory used by ``archive`` and ``unarchive``.
Omitted options fall back to the operator's defaults.
"""

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tocsin.llm.boilerplate import remove_boilerplate
from tocsin.llm.chat import format_chat_logs
from tocsin.llm.decontamination import flag_contamination
from tocsin.llm.language import fit_language_model, identify_language
from tocsin.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tocsin.llm.neighbours import top_inner_products
from tocsin.llm.piece_model import load_piece_model
from tocsin.llm.pieces import decode_pieces, encode_pieces
from tocsin.llm.repeats import remove_repeats
from tocsin.llm.token_counts import count_tokens, load_tokenizer
from tocsin.llm.warc import read_warc, write_warc
from tocsin.session import get_session

_APP_NAME = "tocsin corpus"


def _read_table(path: str) -> DataFrame:
    return get_session(_APP_NAME).read.parquet(path)


def _read_archives(folder: str) -> DataFrame:
    return read_warc(get_session(_APP_NAME), folder)


def _extract_records(records: DataFrame) -> DataFrame:
    """Convert a directory of ``.warc.zst`` files to a table with one row per record."""
    return records


def _detect_languages(
    docs: DataFrame, labelled: DataFrame, **options: float
) -> DataFrame:
    """Train a classifier on a labelled table and predict each document's language."""
    return identify_language(docs, fit_language_model(labelled), **options)


def _deduplicate(docs: DataFrame, **likeness: float) -> DataFrame:
    """Remove exact and near duplicates, keeping one document per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(**likeness))


# Command name -> (operator, loaders for path arguments, option types).
_COMMANDS: dict[
    str, tuple[Callable[..., DataFrame], dict[str, Callable], dict[str, type]]
] = {
    "archive": (write_warc, {}, {"dictionary_records": int, "level": int}),
    "unarchive": (_extract_records, {"input": _read_archives}, {}),
    "identify-language": (
        _detect_languages,
        {"labelled": _read_table},
        {"min_lead": float},
    ),
    "remove-boilerplate": (
        remove_boilerplate,
        {},
        {"max_share": float, "min_pages": int, "host_column": str},
    ),
    "drop-near-duplicates": (
        _deduplicate,
        {},
        {"threshold": float, "shingle_words": int},
    ),
    "remove-repeats": (remove_repeats, {}, {"min_bytes": int, "report_words": int}),
    "flag-contamination": (
        flag_contamination,
        {"benchmark": _read_table},
        {"window": int},
    ),
    "format-chats": (format_chat_logs, {}, {"turns_per_part": int}),
    "encode": (encode_pieces, {"model": load_piece_model}, {}),
    "decode": (decode_pieces, {"model": load_piece_model}, {}),
    "count-tokens": (count_tokens, {"tokenizer": load_tokenizer}, {}),
    "search": (top_inner_products, {"queries": _read_table}, {"k": int}),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tocsin.llm", description="Prepare text for training.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (operator, loaders, options) in _COMMANDS.items():
        summary = operator.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=operator.__doc__
        )
        for path_arg in dict.fromkeys(["input", *loaders, "output"]):
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        for option, arg_type in options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", type=arg_type, default=SUPPRESS
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Fails if the output path already exists."""
    arguments = vars(build_parser().parse_args(argv))
    operator, loaders, _ = _COMMANDS[arguments.pop("command")]
    for name, loader in ({"input": _read_table} | loaders).items():
        arguments[name] = loader(arguments[name])
    input_df = arguments.pop("input")
    output_path = arguments.pop("output")
    if operator is write_warc:
        write_warc(input_df, output_path, **arguments)
    else:
        operator(input_df, **arguments).write.parquet(output_path)
