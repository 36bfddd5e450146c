"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode exposes
a partial write if the job fails while committing. Here each write goes to a new numbered folder
and becomes visible only once that folder contains a commit marker:

    gold/000001-full/             superseded by the next full commit
    gold/000002-full/
    gold/000003-added-batch7/     the tag `batch7` is an idempotency key: it commits only once

Nothing is ever deleted; `superseded_folders` lists what a retention policy can remove. Concurrent
writers to the same output are not supported.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from license_atlas.errors import NotATableError
from license_atlas.sources.files import Folder

_COMMIT_MARKER = "_COMMITTED"
_FOLDER_GLOB = "[0-9]*-{full,added}*"
_FOLDER_NAME = re.compile(r"(\d{6,})-(full|added)(?:-([\w.-]+))?")


class Commit(NamedTuple):
    """A single write: either a full snapshot or an append."""

    number: int
    is_full: bool
    tag: str | None
    path: str


class VersionedOutput:
    """An output folder of sequentially numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def commit(
        self, write_fn: Callable[[str], None], full: bool, tag: str | None = None
    ) -> Commit:
        """Call `write_fn` on a new folder and commit it, unless `tag` is already committed."""
        if tag and (existing_commit := self.tagged(tag)):
            return existing_commit
        parts = [f"{self.next_number():06d}", "full" if full else "added", tag]
        name = "-".join(filter(None, parts))
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        commit = self._parse(name)
        write_fn(commit.path)
        self._folder.touch(f"{name}/{_COMMIT_MARKER}")
        return commit

    def commits(self) -> list[Commit]:
        """Return the active commits: the latest full commit and all later ones."""
        committed = self._finished()
        start = max(
            (index for index, commit in enumerate(committed) if commit.is_full),
            default=0,
        )
        return committed[start:]

    def exists(self) -> bool:
        return bool(self._finished())

    def was_replaced(self) -> bool:
        is_unversioned = not self._folder.holds_match(_FOLDER_GLOB)
        return not is_unversioned and any(
            commit.is_full for commit in self._finished()[1:]
        )

    def tagged(self, tag: str) -> Commit | None:
        """Return the completed commit with this tag, even if it has been superseded."""
        return next((commit for commit in self._finished() if commit.tag == tag), None)

    def tags(self) -> list[str]:
        return [commit.tag for commit in self._finished() if commit.tag]

    def next_number(self) -> int:
        return max((commit.number for commit in self._attempts()), default=0) + 1

    def superseded_folders(self) -> list[str]:
        """Return the folders that predate the latest full commit and are no longer read."""
        min_active_version = min(
            (commit.number for commit in self.commits()), default=0
        )
        return [
            commit.path
            for commit in self._attempts()
            if commit.number < min_active_version
        ]

    def input_paths(self) -> list[str]:
        """Return the active commit folders, or the root path if it contains unversioned files."""
        if self._folder.holds_match(_FOLDER_GLOB):
            return [commit.path for commit in self.commits()]
        return [self.path] if self._folder.exists() else []

    def _attempts(self) -> list[Commit]:
        return sorted(
            map(self._parse, self._folder.names()), key=lambda commit: commit.number
        )

    def _finished(self) -> list[Commit]:
        committed = set(
            map(self._parse, self._folder.subfolders_holding(_COMMIT_MARKER))
        )
        return [commit for commit in self._attempts() if commit in committed]

    def _parse(self, name: str) -> Commit:
        match = _FOLDER_NAME.fullmatch(name)
        if not match:
            raise NotATableError(
                f"{self.path} holds {name!r}, which these jobs did not write"
            )
        return Commit(
            int(match[1]), match[2] == "full", match[3], f"{self.path}/{name}"
        )
