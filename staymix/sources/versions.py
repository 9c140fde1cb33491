"""Versioned output directories with atomic commits.

Jobs never overwrite or delete. Each write goes to a new numbered directory, and a commit marker created afterwards
makes it visible. If a job fails part-way, readers therefore still see the previous version::

    root/v00000001-3fa85f64/            committed
    root/v00000002-9c1b7e02/            abandoned: no commit marker
    root/v00000002-d41d8cd9/            committed and current
    root/_complete/v00000001-3fa85f64
    root/_complete/v00000002-d41d8cd9

Concurrent writers to the same root are not supported.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from posixpath import basename

from pyspark.sql import SparkSession

from staymix.sources.filesystem import create_marker, list_names
from staymix.sources.workspace import scratch_folder

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")

log = logging.getLogger(__name__)


class Versions:
    """Manages the numbered versions under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def complete(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number, oldest first."""
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(name)
            for name in list_names(self.spark, f"{self.root}/_complete")
        )
        return dict(
            sorted(
                (int(match[1]), f"{self.root}/{match[0]}") for match in matches if match
            )
        )

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        return next(reversed(self.complete().values()), None)

    def begin(self, version: int | None = None) -> str:
        """Return a new path for ``version``, by default the next one. Readers ignore it until it is committed."""
        if version is None:
            version = max(self.complete(), default=0) + 1
        return f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, version_dir: str) -> None:
        """Write the commit marker that makes a directory from :meth:`begin` visible to readers."""
        create_marker(self.spark, f"{self.root}/_complete/{basename(version_dir)}")
        log.info("Wrote %s", version_dir)

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        version_dir = self.begin(version)
        yield version_dir
        self.commit(version_dir)


def output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output root: ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else scratch_folder(spark, "output")


def new_run(spark: SparkSession, output_dir: str | None) -> AbstractContextManager[str]:
    """Return a context manager for one job run's output directory, which supersedes earlier runs on success."""
    return Versions(spark, output_root(spark, output_dir)).publish()
