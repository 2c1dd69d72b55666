"""The command line: runs the monitor, replays archives, and shows or exports results."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.sql import SparkSession

from cardvigil.jobs import archive
from cardvigil.jobs.compaction import compact_outputs
from cardvigil.jobs.monitor import run_monitor
from cardvigil.jobs.outputs import alert_counters, namespace_folder, open_namespace
from cardvigil.operators.cards import card_snapshot
from cardvigil.plans.catalog import all_queries
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import PAYMENT_SCHEMA
from cardvigil.session import get_session
from cardvigil.sources.archive import write_topic_archive
from cardvigil.sources.store import Store
from cardvigil.sources.tables import read_messages, read_table
from cardvigil.streaming.broker import start_monitor_on_kafka
from cardvigil.streaming.monitor import start_monitor
from cardvigil.streaming.warm_start import load_card_snapshot

_PATH_ARG_HELP = {
    "source": "log of raw transaction messages: a Parquet file or folder",
    "merchants": "change log of the merchant directory, likewise",
    "dumps": "folder with one <topic>.jsonl per topic",
    "target": "folder for the results",
    "namespace": "name of this team's or environment's results inside the target",
    "progress": "folder for Spark's checkpoint; reuse it to resume",
    "data": "folder that holds the input tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv`, or else the process's arguments, asks for."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def monitor(options: argparse.Namespace) -> None:
    """Run the live monitor until it has caught up or, with --interval, until it is stopped."""
    spark = _build_session(options)
    places = (
        options.source,
        options.merchants,
        options.target,
        options.namespace,
        options.progress,
    )
    settings = {
        "rules": _build_rules(options),
        "interval": options.interval,
        "partitions": options.partitions,
    }
    if options.history:
        snapshot = card_snapshot(read_table(spark, options.history, PAYMENT_SCHEMA))
        load_card_snapshot(
            snapshot, namespace_folder(options.target, options.namespace)
        )
    if options.kafka:
        query = start_monitor_on_kafka(
            spark,
            options.kafka,
            *places,
            **settings,
            max_batch_rows=options.max_batch_rows,
        )
    else:
        query = start_monitor(
            spark, *places, **settings, step_rows=options.max_batch_rows
        )
    query.awaitTermination()
    _print_counters(open_namespace(spark, options.target, options.namespace))


def batch(options: argparse.Namespace) -> None:
    """Run the monitor once over complete logs, replacing what the namespace held."""
    feed, changelog = (
        read_messages(_build_session(options), path)
        for path in (options.source, options.merchants)
    )
    _print_counters(
        run_monitor(
            feed, changelog, options.target, options.namespace, _build_rules(options)
        )
    )


def backfill(options: argparse.Namespace) -> None:
    """Run the monitor once over archived dumps, replacing what the namespace held."""
    places = options.dumps, options.target, options.namespace
    topics = options.transaction_topic, options.merchant_topic
    _print_counters(
        archive.backfill_archive(
            _build_session(options), *places, _build_rules(options), *topics
        )
    )


def replay(options: argparse.Namespace) -> None:
    """Write archived dumps as one keyed message log per topic, and report each one's size and place."""
    store = archive.replay_archive(
        _build_session(options), options.dumps, options.target
    )
    for counts in store.read(archive.TOPIC_COUNTS).orderBy("topic").collect():
        log = (
            None
            if counts.topic is None
            else store.folders(archive.log_table_name(counts.topic))[0].path
        )
        print(json.dumps(counts.asDict() | {"log": log}))


def freeze(options: argparse.Namespace) -> None:
    """Write the two logs as dumps that replay and backfill can read, and print the earlier ones set aside."""
    paths = {
        archive.TRANSACTION_TOPIC: options.source,
        archive.MERCHANT_TOPIC: options.merchants,
    }
    logs = {
        topic: read_messages(_build_session(options), path)
        for topic, path in paths.items()
    }
    print(json.dumps({"superseded": write_topic_archive(logs, options.dumps)}))


def compact(options: argparse.Namespace) -> None:
    """Merge the small output files of a stopped monitor, and print the folders that may be removed."""
    store = compact_outputs(_build_session(options), options.target, options.namespace)
    print(json.dumps({"commit": store.version, "superseded": store.superseded()}))


def summary(options: argparse.Namespace) -> None:
    """Print the number of alerts per type. Safe while the monitor is running."""
    _print_counters(
        open_namespace(_build_session(options), options.target, options.namespace)
    )


def status(options: argparse.Namespace) -> None:
    """Print the latest commit, how far it has read, and the folders that may be removed."""
    store = open_namespace(_build_session(options), options.target, options.namespace)
    print(
        json.dumps(
            {"commit": store.version, **store.notes, "superseded": store.superseded()}
        )
    )


def query(options: argparse.Namespace) -> None:
    """Run one of the ready-made queries, and show its first rows or write it whole."""
    result = all_queries()[options.name](_build_session(options), options.data)
    if options.output:
        result.write.format(options.format).save(options.output)
    else:
        result.show()


def queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardvigil", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *folders: str, rules: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for name in folders:
            sub.add_argument(f"--{name}", required=True, help=_PATH_ARG_HELP[name])
        repeated = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
        sub.add_argument("--conf", type=_assignment, help="a Spark setting", **repeated)
        if rules:
            names = ", ".join(asdict(DEFAULT_RULES))
            sub.add_argument(
                "--rule",
                type=_threshold,
                help=f"one of {names}; times in seconds",
                **repeated,
            )
        return sub

    live = add(
        monitor, "source", "merchants", "target", "namespace", "progress", rules=True
    )
    live.add_argument(
        "--interval", help='time between micro-batches, like "10 seconds"'
    )
    live.add_argument(
        "--partitions",
        type=int,
        default=0,
        help="close no window until this many have valid messages",
    )
    live.add_argument(
        "--history",
        help="stored payments that give the cards a past; read on the first start only",
    )
    live.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="take --source and --merchants as topics on these brokers",
    )
    live.add_argument(
        "--max-batch-rows",
        type=int,
        help="the most transactions in one commit; bounds a catch-up",
    )
    add(batch, "source", "merchants", "target", "namespace", rules=True)
    from_dumps = add(backfill, "dumps", "target", "namespace", rules=True)
    from_dumps.add_argument("--transaction-topic", default=archive.TRANSACTION_TOPIC)
    from_dumps.add_argument("--merchant-topic", default=archive.MERCHANT_TOPIC)
    add(replay, "dumps", "target")
    add(freeze, "source", "merchants", "dumps")
    add(compact, "target", "namespace")
    add(summary, "target", "namespace")
    add(status, "target", "namespace")
    one = add(query, "data")
    one.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="as listed by the command `queries`",
    )
    one.add_argument("--output", help="new folder for the whole result")
    one.add_argument("--format", default="parquet", help="its file format")
    add(queries)
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _threshold(text: str) -> tuple[str, timedelta | float]:
    name, value = _assignment(text)
    default = asdict(DEFAULT_RULES).get(name)
    if default is None:
        raise argparse.ArgumentTypeError(f"there is no rule setting {name!r}")
    return name, (
        timedelta(seconds=float(value))
        if isinstance(default, timedelta)
        else type(default)(value)
    )


def _build_rules(options: argparse.Namespace) -> Rules:
    return replace(DEFAULT_RULES, **dict(options.rule))


def _build_session(options: argparse.Namespace) -> SparkSession:
    return get_session(dict(options.conf))


def _print_counters(store: Store) -> None:
    print(json.dumps(alert_counters(store), sort_keys=True))
