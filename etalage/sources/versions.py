"""Atomic, versioned outputs on a plain file system.

Spark's overwrite mode deletes before it writes, so a failed job would lose the previous output. Instead, every
write goes to a new folder, and a small numbered pointer file then records which folders make up the output:

    <location>/v000002-5f0c1e9a/part-*.parquet
    <location>/_versions/0000000002.json

Readers use the highest version. Nothing is ever deleted; ``unused_folders`` lists what a retention job may
remove. Each location supports one writer at a time: a commit fails if its version number already exists.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from etalage.sources.filesystem import FileSystem

# Regex for data folder names, and glob for a location's pointer files.
DATA_FOLDER_PATTERN = "v[0-9]{6,}-[0-9a-f]{8}"
POINTER_GLOB = "_versions/*.json"


@dataclass(frozen=True)
class Version:
    """A snapshot of an output: its data folders and writer counters. Version 0 means nothing has been committed."""

    number: int = 0
    folders: Sequence[str] = ()
    counters: Mapping[str, int] = field(default_factory=dict)


class VersionedFolder:
    """An output location that is updated through atomic commits."""

    def __init__(self, spark: SparkSession, location: str):
        self._files = FileSystem(spark, location)
        self.location = self._files.qualified(location)
        self._held: list[Version] | None = None

    def latest(self) -> Version:
        """Return the latest version, including any staged by this instance."""
        if self._held:
            return self._held[-1]
        path = self._files.last_matching(f"{self.location}/{POINTER_GLOB}")
        if path is None:
            return Version()
        entry = json.loads(self._files.read_text(path))
        folders = [
            name if "/" in name else f"{self.location}/{name}"
            for name in entry["folders"]
        ]
        return Version(entry["number"], folders, entry["counters"])

    def new_folder(self, base: Version) -> str:
        """Return a unique data folder path for the version after ``base``."""
        return f"{self.location}/v{base.number + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, base: Version, folders: Sequence[str], **counters: int) -> None:
        """Commit ``folders`` as the version after ``base``. Omitted counters keep their values."""
        version = Version(base.number + 1, folders, {**base.counters, **counters})
        if self._held is None:
            self.publish(version)
        else:
            self._held.append(version)

    def publish(self, version: Version) -> None:
        """Write the pointer file that makes ``version`` visible to all readers."""
        folders = [
            folder.removeprefix(f"{self.location}/") for folder in version.folders
        ]
        entry = {
            "number": version.number,
            "folders": folders,
            "counters": version.counters,
        }
        self._files.create_text(
            f"{self.location}/_versions/{version.number:010d}.json", json.dumps(entry)
        )

    @contextmanager
    def holding_back(self) -> Iterator[list[Version]]:
        """Stage the block's commits in the yielded list, where they are visible only to this instance."""
        self._held = []
        try:
            yield self._held
        finally:
            self._held = None

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new folder to write to, which replaces the entire output if the block succeeds."""
        base = self.latest()
        folder = self.new_folder(base)
        yield folder
        self.commit(base, [folder])

    def current_folder(self) -> str | None:
        """Return the folder last committed by ``replacing``, or None if there is none."""
        folders = self.latest().folders
        return folders[-1] if folders else None

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and failed writes. Running jobs or clones may still read them."""
        latest = self.latest()
        data_folders = self._files.matching(f"{self.location}/v[0-9]*-*")
        numbers = {
            folder: int(folder.rsplit("/v", 1)[1].split("-")[0])
            for folder in data_folders
        }
        return [
            folder
            for folder in data_folders
            if numbers[folder] <= latest.number and folder not in latest.folders
        ]


@contextmanager
def changing_together(*outputs: VersionedFolder) -> Iterator[None]:
    """Commit a block's changes to all of ``outputs`` or to none of them.

    Commits are staged until the block has written all its data. If writing a pointer file then fails, the
    outputs already published are rolled back to their previous folders.
    """
    base_versions = [output.latest() for output in outputs]
    with ExitStack() as stack:
        staged_versions = [
            stack.enter_context(output.holding_back()) for output in outputs
        ]
        yield
    published = {}
    try:
        for output, base, versions in zip(outputs, base_versions, staged_versions):
            for version in versions:
                output.publish(version)
                published[output] = version, base.folders
    except BaseException:
        for output, (version, old_folders) in published.items():
            output.commit(version, old_folders)
        raise
