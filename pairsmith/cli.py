"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import SparkSession

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.inference import HostedClient, LiveModel, Model, ReplayModel
from pairsmith.inference.hosted import API_KEY_ENV_VAR
from pairsmith.operators.corpus import Layout, Layouts
from pairsmith.plans import (
    annotation,
    corpus,
    datasets,
    injection,
    inspection,
    learning,
    releases,
)
from pairsmith.plans.job import JobResult, ReportTable
from pairsmith.queries import catalogue
from pairsmith.session import get_spark_session
from pairsmith.sources.scratch import scratch_scope
from pairsmith.sources.tables import load_table

JOBS: tuple[Callable[..., JobResult], ...] = (
    corpus.build_corpus,
    injection.inject,
    injection.reinject,
    injection.inject_and_repair,
    injection.repair_until_filled,
    injection.repair_table,
    datasets.assemble,
    datasets.block,
    datasets.block_files,
    datasets.publish_splits,
    datasets.build_train_set,
    annotation.annotate,
    annotation.back_translate,
    annotation.judge,
    releases.chain_stages,
    releases.build_release,
    releases.explain_failures,
    inspection.preview,
    inspection.preview_files,
    inspection.audit_files,
    inspection.validate,
    learning.train_detector,
    learning.train_error_types,
    learning.train_ratings,
    learning.score_detector,
    catalogue.save_query,
    catalogue.follow,
)
# These jobs write no files, so their result rows are printed to stdout.
_ROW_OUTPUT_JOBS = (
    inspection.preview,
    inspection.preview_files,
    inspection.audit_files,
)


def _layouts(text: str) -> Layouts:
    return {
        source: Layout(**selectors) for source, selectors in json.loads(text).items()
    }


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--replay", metavar="CALL_LOG", help="answer from this Parquet call log"
    )
    backend_group.add_argument(
        "--hosted",
        nargs=2,
        metavar=("ENDPOINT", "MODEL"),
        help="call this hosted model",
    )
    parser.add_argument(
        "--key-variable",
        default=API_KEY_ENV_VAR,
        help="executors' variable with the API key",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="tasks that call the model (default: one per core)",
    )
    parser.add_argument(
        "--threads", type=int, default=1, help="requests in flight per task"
    )
    parser.add_argument(
        "--namespace",
        default="",
        help="a new one reuses no stored answer and no idempotency key",
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    if name == "model":
        _add_model_options(parser)
    elif name == "prompts":
        parser.add_argument("--prompts", help="Parquet table of task and instruction")
    elif name == "layouts":
        json_format = '{"SOURCE": {"link": ..., "body": ..., "card": ...}}'
        parser.add_argument(
            "--layouts",
            type=_layouts,
            default=default,
            help=f"selectors as JSON: {json_format}",
        )
    elif default is parameter.empty:
        parser.add_argument(
            name, nargs="+" if parameter.kind is parameter.VAR_POSITIONAL else None
        )
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            option, type=arg_type, default=default, help=f"default: {default}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pairsmith", description="Build and audit translation-error datasets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
    return parser


def _get_job_parameters(job: Callable[..., JobResult]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _model(spark: SparkSession, args: argparse.Namespace) -> Model:
    if args.replay:
        return ReplayModel(
            load_table(spark, args.replay, "model_calls"),
            identity=f"replay/{args.namespace}",
        )
    endpoint, model_name = args.hosted
    return LiveModel(
        partial(HostedClient, endpoint, model_name, args.key_variable),
        partitions=args.partitions,
        threads=args.threads,
        namespace=args.namespace,
    )


def _load_prompts(spark: SparkSession, path: str | None) -> Prompts:
    if path is None:
        return DEFAULT_PROMPTS
    return Prompts.from_table(load_table(spark, path, "prompt_texts"), DEFAULT_PROMPTS)


def _resolve_job_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> Iterator[object]:
    for parameter in _get_job_parameters(args.job):
        if parameter.name == "model":
            yield _model(spark, args)
        elif parameter.name == "prompts":
            yield _load_prompts(spark, args.prompts)
        elif parameter.kind is parameter.VAR_POSITIONAL:
            yield from getattr(args, parameter.name)
        else:
            yield getattr(args, parameter.name)


def _iter_json_chunks(value: object) -> Iterator[str]:
    """Serialize a report to JSON in chunks, so that tables of any size can be streamed."""
    if isinstance(value, ReportTable):
        yield "["
        for index, row in enumerate(value):
            yield f"{',' * bool(index)}\n  {json.dumps(row, ensure_ascii=False)}"
        yield "]"
    elif isinstance(value, dict):
        yield "{"
        for index, (key, item) in enumerate(value.items()):
            yield f"{',' * bool(index)}\n{json.dumps(key, ensure_ascii=False)}: "
            yield from _iter_json_chunks(item)
        yield "}"
    else:
        yield json.dumps(value, ensure_ascii=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its report as JSON. Row-output jobs print rows to stdout and the report to stderr."""
    args = _build_parser().parse_args(argv)
    spark = get_spark_session()
    with scratch_scope(spark):
        result = args.job(spark, *_resolve_job_arguments(spark, args))
        if args.job in _ROW_OUTPUT_JOBS:
            for row in result.rows.toLocalIterator():
                print(json.dumps(row.asDict(), ensure_ascii=False))
        if result.report:
            stream = sys.stderr if args.job in _ROW_OUTPUT_JOBS else sys.stdout
            stream.writelines(_iter_json_chunks(result.report))
            stream.write("\n")
