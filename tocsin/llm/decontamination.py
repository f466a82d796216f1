"""Detect benchmark questions in a corpus, even if their numbers, names or units were changed.

Questions and documents are normalised to templates: "Tom ran 5 km" becomes "NAME ran NUMBER UNIT".
Sliding windows over the templates are joined by hash. Matches that align a document with a question
must then fill its slots consistently: if Tom is replaced by Ann once, it must be Ann everywhere.
Windows are also joined on their literal words, since stray capitalisation can make any word look
like a name.

Only built-in Spark SQL functions are used. The corpus is prefiltered against the set of window
hashes, and full alignment runs only on the few texts that match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tocsin.llm.texts import digest, join_lookup
from tocsin.operators.skew import lookup_join
from tocsin.scratch import materialize

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent degree degrees
""".split()
# English words that are capitalised because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
    a after all also an and as at before but by calculate compute determine during each every
    finally find for from given he her his how i if in it its later let next now of on she since so
    solve suppose that the their then there these they this to today we what when where which while
    who why with yesterday you
""".split()

_TOKEN_PATTERN = r"[a-z\p{L}\p{M}]+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%]"
_CAPITALISED_PATTERN = r"^\p{Lu}.*\p{Ll}"
# A template stores a hash for each literal word and one of these placeholder codes for each slot.
_NUMBER, _UNIT, _NAME = 1, 2, 3


def _template_code(token: Column, word: Column) -> Column:
    is_name = (
        (token != word)
        & ~word.isin(SENTENCE_OPENERS)
        & token.rlike(_CAPITALISED_PATTERN)
    )
    return (
        when(F.ascii(word).between(ord("0"), ord("9")), _NUMBER)
        .when(
            word.isin(NUMBER_WORDS + UNITS),
            when(word.isin(UNITS), _UNIT).otherwise(_NUMBER),
        )
        .when(is_name, _NAME)
        .otherwise(xxhash64(word))
    )


def _is_slot(code: Column) -> Column:
    return (code >= _NUMBER) & (code <= _NAME)


def _with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase ``words``, their ``hashes`` and its ``template``."""
    tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    return (
        texts.withColumn("tokens", tokens)
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("template", zip_with("tokens", "words", _template_code))
        .drop("text", "tokens")
    )


def _window_keys(width: int) -> list[Column]:
    """Return the literal and template join keys for the ``width`` tokens beginning at ``start``.

    The template key is null if the window has no slots, or if it is mostly slots and would match
    any table of numbers. Both keys are null if the window extends past the end of the text.
    """
    start = col("start")
    in_bounds = start + width <= size("template")
    n_slots = sum(
        _is_slot(get("template", start + i)).cast("int") for i in range(width)
    )
    has_few_slots = n_slots.isin(list(range(1, width // 2 + 1)))
    return [
        when(in_bounds, xxhash64(F.slice("hashes", start + 1, width))),
        when(
            in_bounds & has_few_slots, xxhash64(F.slice("template", start + 1, width))
        ),
    ]


def _explode_window_starts(templates: DataFrame) -> DataFrame:
    # Use an outer explode: a plain explode makes Catalyst recompute the template in a filter.
    return templates.select("*", posexplode_outer("template").alias("start", "code"))


def _document_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    keys = array(*[key for width in widths for key in _window_keys(width)])
    return _explode_window_starts(_with_template(texts)).withColumn(
        "key", explode_outer(keys)
    )


def _item_windows(benchmark: DataFrame, window: int, min_words: int) -> DataFrame:
    """Build windows for each item, both as written and lowercased to disable name detection."""
    items = benchmark.select(
        "item_id", explode(array("text", lower("text"))).alias("text")
    )
    templates = _with_template(items.withColumn("spelling", xxhash64("text")))
    item_width = least(size("template"), lit(window))
    widths = range(min_words, window + 1)
    keys = [when(item_width == width, array(*_window_keys(width))) for width in widths]
    return (
        _explode_window_starts(templates)
        .select(
            explode_outer(coalesce(*keys)).alias("key"),
            "item_id",
            "spelling",
            col("start").alias("item_start"),
            F.slice("words", col("start") + 1, item_width).alias("item_words"),
            F.slice("template", col("start") + 1, item_width).alias("item_template"),
        )
        .filter(isnotnull("key"))
        .distinct()
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the distinct texts that share at least one window key with a benchmark item."""
    keys = materialize(items.select("key").distinct(), "benchmark-keys")
    windows = _document_windows(texts, widths).select("digest", "key")
    hits = lookup_join(
        windows, keys, ["key"], "left_semi", spread_by=[spark_partition_id()]
    )
    digests = materialize(hits.groupBy("digest").count(), "hits")
    candidates, _ = join_lookup(texts, col("digest"), digests, "inner")
    return materialize(
        candidates.select("digest", "text").dropDuplicates(["digest"]), "suspects"
    )


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each original value has a single replacement and distinct names stay distinct."""
    names = F.filter(substitutions, lambda sub: sub["code"] == _NAME)
    originals = transform(substitutions, lambda sub: struct(sub["code"], sub["was"]))
    return (size(array_distinct(originals)) == size(substitutions)) & (
        size(array_distinct(names["now"])) == size(names)
    )


def _find_benchmark_matches(
    candidates: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find text-to-item alignments that match verbatim or with consistent slot substitutions."""
    windows = _document_windows(candidates, widths).select(
        "digest",
        "key",
        "start",
        F.slice("words", col("start") + 1, max(widths)).alias("words"),
    )
    words = F.slice("words", 1, size("item_words"))
    aligned = arrays_zip(
        col("item_template").alias("code"),
        col("item_words").alias("was"),
        words.alias("now"),
    )
    substitutions = F.filter(aligned, lambda entry: _is_slot(entry["code"]))
    return (
        lookup_join(windows, items, ["key"], spread_by=["digest", "start"])
        .groupBy("digest", "item_id", "spelling", col("start") - col("item_start"))
        .agg(
            size(collect_set("start")).alias("n_windows"),
            bool_or(words == col("item_words")).alias("has_verbatim_window"),
            bool_and(words == col("item_words")).alias("is_verbatim"),
            array_distinct(flatten(collect_list(substitutions))).alias("fillers"),
        )
        .filter(
            col("has_verbatim_window") | _is_consistent_substitution(col("fillers"))
        )
    )


def _summarize_contamination(
    texts: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    return (
        _find_benchmark_matches(_find_candidates(texts, items, widths), items, widths)
        .groupBy("digest")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("n_windows").alias("n_windows"),
            bool_or(~col("is_verbatim")).alias("reparameterised"),
        )
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    min_words: int = 6,
    text_column: str = "text",
) -> DataFrame:
    """Flag documents that contain a passage from ``benchmark`` (``item_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter. Items
    with fewer than ``min_words`` words are skipped as too generic. Punctuation and whitespace are
    ignored, and verbatim matching is case-insensitive.

    Adds ``contaminated``, the matched ``item_ids``, ``n_windows`` for the longest match, and
    whether any match was ``reparameterised``. Every input row is returned, and identical texts get
    identical results. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Duplicate items count once. An item with a null id still flags documents, but is omitted from
    ``item_ids``.

    Text is never truncated, and empty input produces empty output. Other columns are preserved
    unless their names collide with an added column.
    """
    items = materialize(
        _item_windows(benchmark, window, min(min_words, window)), "benchmark"
    )
    widths = [row[0] for row in items.select(size("item_words")).distinct().collect()]
    texts = docs.select(
        digest(text_column).alias("digest"), col(text_column).alias("text")
    )
    summaries = materialize(
        _summarize_contamination(texts, items, widths or [window]), "leaks"
    )
    joined, summary_column = join_lookup(docs, digest(text_column), summaries)
    summary = col(summary_column)
    return joined.withColumns(
        {
            "contaminated": summary.isNotNull(),
            "item_ids": coalesce(summary["item_ids"], array()),
            "n_windows": zeroifnull(summary["n_windows"]),
            "reparameterised": coalesce(summary["reparameterised"], lit(False)),
        }
    ).drop(summary_column)
