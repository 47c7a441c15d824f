"""Staged writes that publish outputs only once they are complete.

Each output is written to a hidden staging directory next to its target path and renamed into place on success, so a
failed write or an interrupted job leaves the previous output intact. A replaced output is kept as a hidden backup for
the user to delete or restore. The target path is left empty only if the process is killed between the two renames;
`list_previous_outputs` can then be used to find the last output.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from pairsmith.sources.filesystem import Location

_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+|[_.]")

# Maps each output URI in the enclosing `published_together` block to its staging directory.
_staged_outputs: ContextVar[dict[str, str]] = ContextVar("drafts")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` is a directory containing files other than Spark output, which a write would displace."""
    target = Location(spark, path)
    if not target.is_file() and not all(
        map(_SPARK_OUTPUT_PATTERN.match, target.names())
    ):
        raise FileExistsError(
            f"{target.uri} holds files that are not an earlier output; choose another place"
        )


def _hidden_sibling_path(uri: str, suffix: str) -> str:
    """Return a dot-prefixed sibling path, which readers of the parent directory ignore."""
    parent_dir, _, name = uri.rpartition("/")
    return f"{parent_dir}/.{name}.{suffix}"


def list_previous_outputs(spark: SparkSession, path: str) -> list[str]:
    """Return the backup paths of the outputs replaced at `path`, oldest first."""
    parent_dir, _, prefix = _hidden_sibling_path(
        Location(spark, path).uri, "replaced-"
    ).rpartition("/")
    return [
        f"{parent_dir}/{name}"
        for name in Location(spark, f"{parent_dir}/").names()
        if name.startswith(prefix)
    ]


def _publish(spark: SparkSession, staging_paths: dict[str, str]) -> None:
    """Back up all existing outputs, then move the staged ones in, so old and new are never visible together."""
    backup_suffix = f"replaced-{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}"
    backup_moves = [
        (output, _hidden_sibling_path(output, backup_suffix))
        for output in staging_paths
        if Location(spark, output).exists()
    ]
    completed_moves = []
    try:
        for source, target in [
            *backup_moves,
            *((staging_path, output) for output, staging_path in staging_paths.items()),
        ]:
            Location(spark, source).move_to(Location(spark, target))
            completed_moves.append((source, target))
    except BaseException:
        for source, target in reversed(completed_moves):
            Location(spark, target).move_to(Location(spark, source))
        raise


@contextmanager
def published_together(spark: SparkSession) -> Iterator[None]:
    """Publish all outputs staged within the block on exit, or none of them if it fails."""
    if _staged_outputs.get(None) is not None:
        yield
        return
    staging_paths: dict[str, str] = {}
    token = _staged_outputs.set(staging_paths)
    try:
        yield
        _publish(spark, staging_paths)
    except BaseException:
        for staging_path in staging_paths.values():
            Location(spark, staging_path).remove()
        raise
    finally:
        _staged_outputs.reset(token)


def write_staged(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` with a new staging path, then publish the result to `path`."""
    check_replaceable(spark, path)
    output = Location(spark, path).uri
    with published_together(spark):
        if output in (staging_paths := _staged_outputs.get()):
            raise ValueError(f"{output} is written twice")
        staging_paths[output] = _hidden_sibling_path(output, f"draft-{uuid4().hex}")
        write_fn(staging_paths[output])
