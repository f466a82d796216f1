"""Streaming aggregations over time windows. Late messages are never dropped."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    octet_length,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from tocsin.frames import create_empty_df
from tocsin.functions.coercion import or_zero
from tocsin.functions.timestamps import (
    PRODUCER_FORMATS,
    to_microseconds,
    time_bucket_start,
    to_instant,
)
from tocsin.operators.enrich import with_casualties, with_severity
from tocsin.operators.messages import decode_events, decode_events_with_id
from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import lookup_join
from tocsin.schemas import COUNT_FIELDS, struct_of
from tocsin.scratch import materialize
from tocsin.sources import files
from tocsin.sources.topic import Topic
from tocsin.streaming.outputs import (
    open_derived_table,
    materialize_window_aggregates,
    upsert_batch,
)
from tocsin.streaming.runner import Batch, StreamOptions, read_event_stream, run_batches

HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)

LEADERBOARD_INTERVAL = "15 minutes"
LEADERBOARD_SCHEMA = struct_of(
    window_start=TimestampType(),
    position=IntegerType(),
    country_txt=StringType(),
    incidents=LongType(),
)
_OCCURRENCE_SCHEMA = struct_of(
    quarter=LongType(), country_txt=StringType(), eventid=StringType()
)

# This sketch size keeps the percentile rank error below 0.2%.
_SKETCH_SIZE = 2048
_QUARTERS_PER_WINDOW = HOUR // QUARTER_HOUR
_QUARTERS_PER_DAY = timedelta(days=1) // QUARTER_HOUR


def _parse_sent_at() -> Column:
    return to_instant(col("timestamp"), PRODUCER_FORMATS)


def severity_windows(topic: Topic, output: str, options: StreamOptions) -> DataFrame:
    """Aggregate message and casualty counts by severity level and hour of the producer timestamp.

    Falls back to the broker timestamp if the producer timestamp cannot be parsed.
    """
    decoded = decode_events(
        read_event_stream(topic, options), (*COUNT_FIELDS, "timestamp")
    )
    messages = with_severity(with_casualties(decoded))
    hour = time_bucket_start(coalesce(_parse_sent_at(), "broker_ts"), HOUR)
    aggregates = messages.groupBy(hour.alias("window_start"), "severity_level").agg(
        count("*").alias("messages"), or_zero(F.sum("casualties")).alias("casualties")
    )
    return materialize_window_aggregates(
        aggregates, ["window_start", "severity_level"], output, options
    )


def delivery_latency(
    topic: Topic,
    output: str,
    options: StreamOptions,
    late_after: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Aggregate producer-to-broker latency by hour of the broker timestamp.

    Counts are exact; the median and 99th percentile are estimated with a fixed-size KLL sketch.
    """
    delays = (
        decode_events(read_event_stream(topic, options), ["timestamp"])
        .select(
            time_bucket_start("broker_ts", HOUR).alias("window_start"),
            (unix_micros("broker_ts") - unix_micros(_parse_sent_at())).alias("delay"),
        )
        .dropna(subset="delay")
    )
    sketch = kll_sketch_agg_bigint("delay", _SKETCH_SIZE)
    aggregates = delays.groupBy("window_start").agg(
        count("*").alias("n"),
        count_if(col("delay") > to_microseconds(late_after)).alias("late"),
        kll_sketch_get_quantile_bigint(sketch, lit(0.5)).alias("p50_micros"),
        kll_sketch_get_quantile_bigint(sketch, lit(0.99)).alias("p99_micros"),
    )
    return materialize_window_aggregates(aggregates, ["window_start"], output, options)


def ingest_runs(
    topic: Topic,
    output: str,
    options: StreamOptions,
    longest_pause: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Sessionize each partition's messages into runs, including open ones, and compute throughput.

    The stream aggregates by time slots of width ``longest_pause``, so a slot never spans two runs.
    Runs are then built from those slots, so a late message can still merge two runs into one.
    """
    slots = (
        read_event_stream(topic, options)
        .groupBy(
            "topic_partition",
            time_bucket_start("broker_ts", longest_pause).alias("slot"),
        )
        .agg(
            F.min("broker_ts").alias("first_ts"),
            F.max("broker_ts").alias("last_ts"),
            count("*").alias("messages"),
            or_zero(F.sum(octet_length("value"))).alias("total_bytes"),
        )
    )
    partition_window = Window.partitionBy("topic_partition").orderBy("slot")
    gap_micros = unix_micros("first_ts") - unix_micros(
        lag("last_ts").over(partition_window)
    )
    duration_seconds = (unix_micros("run_end") - unix_micros("run_start")) / 1e6
    return (
        materialize_window_aggregates(
            slots, ["topic_partition", "slot"], output, options
        )
        .withColumn(
            "starts", when(gap_micros <= to_microseconds(longest_pause), 0).otherwise(1)
        )
        .withColumn("run", F.sum("starts").over(partition_window))
        .groupBy("topic_partition", "run")
        .agg(
            F.min("first_ts").alias("run_start"),
            F.max("last_ts").alias("run_end"),
            F.sum("messages").alias("messages"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .withColumn("per_second", try_divide("messages", duration_seconds))
        .drop("run")
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Emit each row once per sliding window containing it, keyed by the window's first quarter hour."""
    quarter = col("quarter")
    windows = sequence(quarter - (_QUARTERS_PER_WINDOW - 1), quarter)
    return df.withColumn("window", explode(windows))


def _read_nearby_occurrences(state_path: str, quarters: DataFrame) -> DataFrame:
    """Read stored occurrences that may share a window with ``quarters``, pruning other day partitions."""
    spark = quarters.sparkSession
    margin = _QUARTERS_PER_WINDOW - 1
    quarter = col("quarter")
    bounds = quarters.select(
        explode(array(quarter - margin, quarter + margin)).alias("quarter")
    )
    days, lower, upper = bounds.agg(
        collect_set(_day_partition()), F.min(quarter), F.max(quarter)
    ).first()
    partition_paths = [
        path for day in days if files.exists(spark, path := f"{state_path}/day={day}")
    ]
    if not partition_paths:
        return create_empty_df(spark, _OCCURRENCE_SCHEMA)
    occurrences = spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
        *map(files.literal_glob, partition_paths)
    )
    return occurrences.filter(quarter.between(lower, upper))


def _day_partition() -> Column:
    return floor(col("quarter") / _QUARTERS_PER_DAY)


def _rank_top_countries(
    occurrences: DataFrame, quarters: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` countries by distinct incidents for each window overlapping ``quarters``."""
    affected_windows = _explode_windows(quarters).select("window")
    counts = (
        lookup_join(
            _explode_windows(occurrences), affected_windows, ["window"], "left_semi"
        )
        .groupBy("window", "country_txt")
        .agg(count_distinct("eventid").alias("incidents"))
    )
    top_countries = top_per_group(
        counts, ["window"], [desc("incidents"), "country_txt"], k
    )
    window_start = timestamp_micros(col("window") * to_microseconds(QUARTER_HOUR))
    return top_countries.withColumn("window_start", window_start)


def country_leaderboard(
    topic: Topic, output: str, options: StreamOptions, k: int = 10
) -> DataFrame:
    """Maintain the top ``k`` countries by distinct incidents per hour, sliding every 15 minutes.

    Exact distinct counts require every ID. Instead of holding them in memory, the job stores each
    ID once per country and quarter hour in its checkpoint directory, partitioned by day. Each batch
    reads only the relevant partitions and recomputes only the affected windows.
    """
    spark = topic.spark
    leaderboard = open_derived_table(
        spark,
        output,
        LEADERBOARD_SCHEMA,
        ["window_start", "position"],
        options.checkpoint,
    )
    state_path = f"{options.checkpoint}/sightings"
    quarter = expr(f"unix_micros(quarter_start) div {to_microseconds(QUARTER_HOUR)}")
    occurrences = (
        decode_events_with_id(read_event_stream(topic, options), ["country_txt"])
        .dropna(subset="country_txt")
        .withColumn("quarter_start", time_bucket_start("broker_ts", QUARTER_HOUR))
        .select(quarter.alias("quarter"), "country_txt", "eventid")
    )

    def update_leaderboard(batch_df: DataFrame, batch: Batch) -> None:
        incoming = materialize(batch_df.distinct(), "sightings")
        quarters = materialize(incoming.select("quarter").distinct(), "quarters")
        stored = _read_nearby_occurrences(state_path, quarters)
        upsert_batch(
            leaderboard, _rank_top_countries(stored.union(incoming), quarters, k), batch
        )
        new = incoming.join(stored, _OCCURRENCE_SCHEMA.names, "left_anti").withColumn(
            "day", _day_partition()
        )
        new.write.mode("append").partitionBy("day").parquet(state_path)

    run_batches(occurrences, update_leaderboard, options, LEADERBOARD_INTERVAL)
    return leaderboard.read()
