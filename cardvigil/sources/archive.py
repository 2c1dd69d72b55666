"""Read and write log dump archives: one `<topic>.jsonl` per topic, with a `{key, value, ts_ms}` object per line.

A dump is either a single text file or a directory of part files ordered by name, as written by
Spark.
"""

import uuid
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    unix_millis,
    when,
    zeroifnull,
)

from cardvigil.functions.columns import (
    cached_expression,
    union_all,
    with_pushdown_barrier,
)
from cardvigil.functions.json_fields import (
    is_string,
    parse_json_tokens,
    text_of,
    is_valid_object,
)
from cardvigil.primitives.execution import run_concurrently, materialize
from cardvigil.schemas import ARRIVAL_ORDER
from cardvigil.sources.folders import Location

DUMP_SUFFIX = ".jsonl"
LINE_FIELDS = ("key", "value", "ts_ms")

# `restore_dumps` encodes each dump's file name in a partition directory name.
_RESTORED_PREFIX = "file_name="

# Spark's JSON parser ignores anything after the first object. This sentinel field is inserted before
# a line's last brace, so it is parsed only if that brace closes the first object. Its name is
# random to avoid collisions with input fields.
_LINE_END_SENTINEL = f"_end_{uuid.uuid4().hex}"

_SPLIT_KEY = ["topic", "part", "split_start"]
_LINE_SCHEMA = (
    "topic string, part string, split_start bigint, line_id bigint, line string"
)


def restore_dumps(lines: DataFrame, archive_dir: str) -> None:
    """Write a DataFrame of `file_name`, `line_pos` and `line_text` to a new directory of dumps."""
    sort_cols = ("file_name", "line_pos")
    sorted_df = lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # The reader strips a byte order mark from the start of each part file, which could make a malformed line valid.
    padded_bom_line = when(
        col("line_text").startswith("\ufeff"), concat(lit(" "), "line_text")
    )
    sorted_df.select(
        "file_name", coalesce(padded_bom_line, "line_text")
    ).write.partitionBy("file_name").text(archive_dir)


def write_topic_archive(logs: Mapping[str, DataFrame], archive_dir: str) -> list[str]:
    """Write each topic's log to a dump, one line per message in arrival order. Null keys and values are omitted.

    Each dump is published atomically. An existing dump of the same topic is moved to a backup path
    that readers skip. Returns the backup paths so the caller can apply its retention policy.
    """
    if invalid_topics := [
        topic
        for topic in logs
        if not topic or "/" in topic or topic.startswith((".", "_"))
    ]:
        raise ValueError(f"a topic must be a plain file name, unlike {invalid_topics}")
    spark = next(iter(logs.values())).sparkSession
    archive = Location(spark.sparkContext, archive_dir)
    fields = zip(
        (col("msg_key"), col("msg_value"), unix_millis("record_ts")), LINE_FIELDS
    )
    json_line = to_json(
        struct(*(value.alias(name) for value, name in fields)),
        {"ignoreNullFields": "true"},
    )

    def write_dump(topic: str) -> str | None:
        staging = archive.unique_child("_incoming")
        target = archive / f"{topic}{DUMP_SUFFIX}"
        backup = None
        logs[topic].orderBy(*ARRIVAL_ORDER).select(json_line).write.text(staging.path)
        if target.exists():
            backup = archive.unique_child(f"_superseded-{topic}")
            target.rename_to(backup)
        staging.rename_to(target)
        return backup and backup.path

    return [
        path
        for path in run_concurrently(
            spark, (partial(write_dump, topic) for topic in logs)
        )
        if path
    ]


def list_archived_topics(spark: SparkSession, archive_dir: str) -> list[str]:
    """List the topics that have a dump in `archive_dir`. Raises `FileNotFoundError` if there are none."""
    topics = list(_find_dumps(spark, archive_dir))
    if not topics:
        raise FileNotFoundError(f"no {DUMP_SUFFIX} dump in {archive_dir}")
    return topics


def read_topic_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive as one row per non-blank line, with its `topic` and `line_no`.

    A line is `malformed` unless it is exactly one JSON object with a string key, a string value
    and an integer timestamp, all optional. Malformed lines keep their text in `raw`. A missing
    value defaults to an empty string and a missing timestamp to 0.

    `latest_ts_ms` is the running maximum timestamp within the dump. It and the line number are derived
    from one small summary per file split, so lines are sorted only if `latest_ts_ms` is used.
    """
    lines = materialize(_scan_dumps(spark, archive_dir))
    dump_window = Window.partitionBy("topic").orderBy(
        length("part"), "part", "split_start"
    )
    split_stats = (
        lines.groupBy(_SPLIT_KEY)
        .agg(
            count("*").alias("lines"),
            F.max("line_id").alias("last_id"),
            F.max("ts_ms").alias("latest"),
        )
        .select(
            *_SPLIT_KEY,
            (F.sum("lines").over(dump_window) - col("last_id")).alias("id_to_number"),
            F.max("latest")
            .over(dump_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("latest_before"),
        )
    )
    running_max_ts = greatest(
        "latest_before",
        F.max("ts_ms").over(Window.partitionBy(_SPLIT_KEY).orderBy("line_id")),
    )
    return (
        lines.filter(~col("blank"))
        .join(materialize(split_stats), _SPLIT_KEY)
        .withColumns(
            {
                "line_no": col("line_id") + col("id_to_number"),
                "latest_ts_ms": running_max_ts,
            }
        )
        .select(
            "topic",
            "line_no",
            "msg_key",
            "msg_value",
            "ts_ms",
            "malformed",
            "raw",
            "latest_ts_ms",
        )
    )


def read_unnumbered_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive in a single pass, like `read_topic_archive` but without `line_no` and `latest_ts_ms`."""
    lines = _scan_dumps(spark, archive_dir).filter(~col("blank"))
    return lines.select("topic", "msg_key", "msg_value", "ts_ms", "malformed", "raw")


def _find_dumps(spark: SparkSession, archive_dir: str) -> dict[str, Location]:
    archive = Location(spark.sparkContext, archive_dir)
    if not archive.exists():
        raise FileNotFoundError(f"the dump folder {archive_dir} does not exist")
    dumps = {}
    for entry in archive.children():
        is_restored = entry.name.startswith(_RESTORED_PREFIX)
        file_name = (
            unquote(entry.name.removeprefix(_RESTORED_PREFIX))
            if is_restored
            else entry.name
        )
        if not file_name.endswith(DUMP_SUFFIX):
            continue
        if entry.name.startswith(("_", ".")):
            raise ValueError(f"Spark would skip {entry.path} as hidden; rename it")
        dumps[file_name.removesuffix(DUMP_SUFFIX)] = entry
    return dumps


def _scan_dumps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read and parse every line, adding its file split and an ID that is consecutive within the split."""
    dump_dfs = [
        spark.read.text(dump.pattern).select(
            lit(topic).alias("topic"),
            col("_metadata.file_name").alias("part"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("line_id"),
            col("value").alias("line"),
        )
        for topic, dump in _find_dumps(spark, archive_dir).items()
    ]
    lines = union_all(dump_dfs) if dump_dfs else spark.createDataFrame([], _LINE_SCHEMA)
    parsed_df = lines.withColumn("tokens", _line_tokens()).withColumn(
        "sound", _is_well_formed()
    )
    return with_pushdown_barrier(parsed_df, **_message_columns()).drop(
        "line", "tokens", "sound"
    )


@cached_expression
def _line_tokens() -> Column:
    line = btrim("line", lit(" \t"))
    # An empty object must not get a comma before the sentinel field.
    json_prefix = when(line.rlike(r"\A\{[ \t]*+\}\z"), "{").when(
        line.endswith("}"), concat(left(line, length(line) - 1), lit(","))
    )
    return parse_json_tokens(
        concat(json_prefix, lit(f'"{_LINE_END_SENTINEL}":0}}')),
        (*LINE_FIELDS, _LINE_END_SENTINEL),
    )


@cached_expression
def _is_well_formed() -> Column:
    key, value, ts_ms = (col("tokens")[name] for name in LINE_FIELDS)
    return (
        is_valid_object(col("tokens"))
        & col("tokens")[_LINE_END_SENTINEL].isNotNull()
        & (key.isNull() | is_string(key))
        & (value.isNull() | is_string(value))
        & (
            ts_ms.isNull()
            | (ts_ms.rlike(r"\A-?\d+\z") & ts_ms.try_cast("bigint").isNotNull())
        )
    )


@cached_expression
def _message_columns() -> dict[str, Column]:
    is_valid, (key, value, ts_ms) = col("sound"), (
        col("tokens")[name] for name in LINE_FIELDS
    )
    return {
        "msg_key": when(is_valid, text_of(key)),
        "msg_value": when(is_valid, coalesce(text_of(value), lit(""))),
        "ts_ms": when(is_valid, zeroifnull(ts_ms.try_cast("bigint"))),
        "malformed": ~is_valid,
        "raw": when(~is_valid, col("line")),
        "blank": btrim("line", lit(" \t")) == "",
    }
