"""Exact token counts for a byte-level BPE tokenizer, without encoding full documents.

These tokenizers split text into pre-tokens (roughly words) and apply merges only within them. Each
distinct pre-token in the corpus is therefore tokenized once, and a document's token count is the
sum of frequency times piece count over its pre-tokens.

The most frequent pre-tokens, up to a fixed size limit, are resolved with a map-side join. Only rare
pre-tokens are shuffled, which keeps the shuffle small and free of hot keys.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from tokenizers import Tokenizer, pre_tokenizers

from tocsin.llm.arrays import to_list_array
from tocsin.llm.batches import Batches, batch_udf, map_batches
from tocsin.llm.pre_tokens import PreTokenizer
from tocsin.llm.texts import text_or_empty
from tocsin.scratch import materialize

# Per-entry overhead in the common pre-token table, excluding the text: an offset and a count.
_ENTRY_BYTES = 8


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, which only needs to exist on the submitting machine.

    Raises ValueError unless the tokenizer splits unmodified text with the standard byte-level
    regex.
    """
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _count_pieces(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the ``occurrences`` and ``pieces`` of each distinct ``pre_token`` in the corpus."""
    pre_tokenizer = PreTokenizer(tokenizer)

    def count_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            counts = pre_tokenizer.split(batch["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), names=["pre_token", "n"])

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        encoded = (
            tokenizer.encode(t, add_special_tokens=False)
            for t in pre_tokens.to_pylist()
        )
        return pa.array(map(len, encoded), pa.int32())

    return (
        map_batches(texts.select("text"), count_occurrences, "pre_token string, n long")
        .groupBy("pre_token")
        .agg(F.sum("n").alias("occurrences"))
        .withColumn(
            "pieces", batch_udf(texts.sparkSession, count_pieces, "int")("pre_token")
        )
    )


def _split_by_frequency(
    piece_counts: DataFrame, max_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Split pre-tokens into a common Arrow table and a rare DataFrame.

    Uses the lowest frequency cutoff at which the common table fits in ``max_bytes``.
    """
    freq_bin = floor(4 * log2("occurrences"))
    sizes = piece_counts.groupBy(freq_bin).agg(
        F.sum(octet_length("pre_token") + _ENTRY_BYTES)
    )
    cutoff_bin, total_bytes = -1, 0
    for current_bin, size in sorted(sizes.collect(), reverse=True):
        total_bytes += size
        if total_bytes > max_bytes:
            cutoff_bin = current_bin
            break
    common = piece_counts.filter(freq_bin > cutoff_bin).select("pre_token", "pieces")
    rare = piece_counts.filter(freq_bin <= cutoff_bin).select("pre_token", "pieces")
    return common.toArrow().combine_chunks(), rare


def _count_pre_tokens_per_row(
    row_idx: np.ndarray, pre_tokens: pa.Array, n_rows: int
) -> pa.ListArray:
    """Return a list of distinct pre-tokens and their counts ``n`` for each of ``n_rows`` rows."""
    occurrences = pa.table({"row": row_idx, "pre_token": pre_tokens})
    grouped = occurrences.group_by(["row", "pre_token"], use_threads=False)
    aggregated = grouped.aggregate([([], "count_all")])
    counts = aggregated.rename_columns({"count_all": "n"}).sort_by("row")
    names = ["pre_token", "n"]
    entries = pa.StructArray.from_arrays(
        [counts[name].combine_chunks() for name in names], names
    )
    return to_list_array(
        entries, np.bincount(counts["row"].to_numpy(), minlength=n_rows)
    )


def _with_common_token_counts(
    texts: DataFrame, pre_tokenizer: PreTokenizer, common: pa.Table
) -> DataFrame:
    """Count each row's ``tokens`` from common pre-tokens and the frequencies of ``rare`` ones."""

    def join_common(batch: pa.Array) -> pa.Array:
        split_texts = pre_tokenizer.split(batch)
        row_idx = split_texts.value_parent_indices().to_numpy()
        pre_tokens = split_texts.flatten()
        common_idx = pc.index_in(pre_tokens, common["pre_token"])
        pieces = common["pieces"].take(common_idx).fill_null(0).to_numpy()
        n_tokens = np.bincount(row_idx, pieces, len(batch)).astype(np.int64)
        rare = _count_pre_tokens_per_row(
            row_idx[pieces == 0], pre_tokens.filter(pieces == 0), len(batch)
        )
        return pa.StructArray.from_arrays([n_tokens, rare], ["tokens", "rare"])

    schema = "tokens long, rare array<struct<pre_token: string, n: long>>"
    join_common_udf = batch_udf(texts.sparkSession, join_common, schema)
    counted = texts.withColumn("counted", join_common_udf("text"))
    return counted.select(
        monotonically_increasing_id().alias("row"),
        "id",
        octet_length("text").cast("long").alias("n_bytes"),
        "counted.*",
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    broadcast_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 size ``n_bytes`` and ``n_tokens``. Other columns are ignored.

    No BOS or EOS token is added, and a special token in the text counts as one token. Texts are
    never truncated, and null text is treated as empty. Rows with null or duplicate ids each get
    their own result, and empty input produces empty output. ``broadcast_bytes`` limits the size of
    the common pre-token table and does not affect the counts.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    piece_counts = materialize(_count_pieces(texts, tokenizer), "pre-tokens")
    common, rare = _split_by_frequency(piece_counts, broadcast_bytes)
    # Materialize first so that the generated row ids stay stable across task retries.
    counts = materialize(
        _with_common_token_counts(texts, PreTokenizer(tokenizer), common), "frequencies"
    )
    rare_totals = (
        counts.select("row", inline("rare"))
        .join(rare, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("n") * col("pieces")).alias("rare_tokens"))
    )
    return counts.join(rare_totals, "row", "left").select(
        col("id").alias(id_column),
        "n_bytes",
        (col("tokens") + zeroifnull("rare_tokens")).alias("n_tokens"),
    )
