"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Line frequency is computed per host. A footer on every page of one small site is removed, while a
quotation that appears on a few pages of many sites is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tocsin.llm.texts import join_lookup
from tocsin.operators.skew import lookup_join
from tocsin.scratch import materialize

_TRIM_CHARS = " \t\r"


def _split_lines(text_column: str) -> Column:
    return split(text_column, "\n")


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _sorted_contains(values: Column, value: Column) -> Column:
    """Test membership by binary search; ``array_contains`` would be quadratic on long pages."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(values, next_index) <= value, next_index).otherwise(index)

    exponents = sequence(ceil(log2(size(values))), lit(0))
    return get(values, aggregate(exponents, lit(0), advance)) == value


def _find_boilerplate_by_host(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return each host's boilerplate line hashes as a sorted ``lines`` array.

    The array size is bounded by the host's mean lines per page divided by ``max_share``,
    regardless of its page count.
    """
    # Append a null sentinel line to each page so the same aggregation also counts pages per host.
    distinct_lines = array_except("lines", array(_hash_line(lit(""))))
    line_hash = explode(array_append(distinct_lines, lit(None).cast("long"))).alias(
        "line"
    )
    line_counts = materialize(
        pages.select("host", line_hash)
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages),
        "line-counts",
    )
    totals = line_counts.filter(isnull("line")).select(
        "host", col("pages").alias("host_pages")
    )
    return (
        lookup_join(line_counts.filter(isnotnull("line")), totals, ["host"])
        .filter(col("pages") / col("host_pages") > max_share)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("lines"))
    )


def remove_boilerplate(
    docs: DataFrame,
    *,
    max_share: float = 0.02,
    min_pages: int = 5,
    count_copies: bool = True,
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_share`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small hosts do not lose all
    their content. Text is split on line feeds, and lines are compared by a 64-bit hash after
    trimming spaces, tabs and carriage returns. Each line counts once per page, and blank lines are
    always kept.

    Returns every input row with cleaned text, plus ``n_lines`` and ``n_lines_removed``. Null text
    stays null and has zero lines, but still counts towards its host's page total. A page that
    contains only boilerplate becomes empty. Rows with a null host are grouped as one host.
    Duplicate rows count as separate pages. With ``count_copies=False``, a host's pages with
    identical lines count once, so that a duplicated article is not mistaken for boilerplate.

    Text is never truncated, and empty input produces empty output. Other columns are preserved
    unless their names collide with an added column.
    """
    host = xxhash64(host_column)
    line_hashes = coalesce(transform(_split_lines(text_column), _hash_line), array())
    all_pages = docs.select(host.alias("host"), line_hashes.alias("lines"))
    pages = all_pages if count_copies else all_pages.distinct()
    boilerplate = materialize(
        _find_boilerplate_by_host(pages, max_share, min_pages), "boilerplate"
    )

    joined, temp_column = join_lookup(docs, host, boilerplate)
    excluded_hashes = col(temp_column)["lines"]
    content = F.filter(
        _split_lines(text_column),
        lambda line: excluded_hashes.isNull()
        | ~_sorted_contains(excluded_hashes, _hash_line(line)),
    )
    n_lines = array_size(_split_lines(text_column)).cast("long")
    filtered = joined.withColumn(
        temp_column, struct(content.alias("kept"), n_lines.alias("n_lines"))
    )
    page = col(temp_column)
    return filtered.withColumns(
        {
            text_column: array_join(page["kept"], "\n"),
            "n_lines": zeroifnull(page["n_lines"]),
            "n_lines_removed": zeroifnull(page["n_lines"] - array_size(page["kept"])),
        }
    ).drop(temp_column)
