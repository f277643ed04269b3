"""Versioned output directories that keep a failed job from corrupting committed data.

Each write goes to a new directory and is committed with a marker file. Readers use the latest
commit marker and ignore uncommitted directories. Only one job may write under a root at a time.
"""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfcast.sources import files

log = logging.getLogger(__name__)

MARKER = "_FINISHED.json"


@dataclass(frozen=True)
class Version:
    """An output directory and the metadata (``notes``) stored in its commit marker."""

    number: int
    folder: str
    notes: dict


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier, recorded in commit metadata to detect replays."""

    stream: str
    batch: int


@dataclass(frozen=True)
class Versions:
    """The version history under a root directory."""

    spark: SparkSession
    root: str

    def finished(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for number in sorted(self.numbers(), reverse=True):
            version_dir = self.folder(number)
            if files.exists(self.spark, marker_path := f"{version_dir}/{MARKER}"):
                yield Version(
                    number,
                    version_dir,
                    json.loads(files.read_text(self.spark, marker_path)),
                )

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in self.finished():
            return version
        raise FileNotFoundError(f"nothing has been saved under {self.root}")

    def notes(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        return next((version.notes for version in self.finished()), {})

    def has(self, delivery: MicroBatch | None) -> bool:
        """Return whether this micro-batch, or a later one from its stream, is committed."""
        if delivery is None:
            return False
        return (
            self.notes().get("deliveries", {}).get(delivery.stream, -1)
            >= delivery.batch
        )

    @contextmanager
    def new(self, delivery: MicroBatch | None = None, **metadata) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an error.

        The version inherits the previous version's metadata, which the block may modify.
        """
        base_version = next(self.finished(), None)
        metadata = (deepcopy(base_version.notes) if base_version else {}) | metadata
        if delivery:
            metadata.setdefault("deliveries", {})[delivery.stream] = delivery.batch
        number = max(self.numbers(), default=0) + 1
        version = Version(number, self.folder(number), metadata)
        files.make_folder(self.spark, version.folder)
        yield version
        if next(self.finished(), None) != base_version:
            raise RuntimeError(f"another job wrote under {self.root} in the meantime")
        files.write_text(
            self.spark, f"{version.folder}/{MARKER}", json.dumps(version.notes)
        )
        log.info("finished %s", version.folder)

    def folder(self, number: int) -> str:
        """Return the directory path of a version."""
        return f"{self.root}/v{number:06d}"

    def numbers(self) -> list[int]:
        """Return all version numbers, including uncommitted ones."""
        names = files.list_names(self.spark, self.root)
        return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)]
