"""Track directory ownership under a storage root to decide what Spark may delete and what must be archived.

Every application that writes to a directory adds a metadata file named with its signature. An application owns the
directory as long as no other signature is present. A directory it does not own is never deleted: on replacement, a
single rename archives it under ``_superseded``, which readers ignore. Cleanup is left to the owner of the root.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.sources.folders import Folder

TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")

SUPERSEDED = "_superseded"
STAGED = "_staged_"

# The wildcard matches the writer's signature.
TABLE_METADATA_GLOB = "_table-*.json"

# Matches everything except Spark's "part-" data files, which are too numerous to list.
NON_DATA_FILE_GLOB = "{[!p]*,p[!a]*,pa[!r]*,par[!t]*,part[!-]*,p,pa,par,part}"

# Other entries that Spark or this library creates in a table directory.
TABLE_ENTRY_PATTERN = re.compile(
    r"\w+=.*|_table-.*\.json|_SUCCESS|_temporary|\.spark-staging-.*"
)


def application_id(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def validate_table_name(name: str) -> str:
    if not TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a table; use lower-case letters, digits and underscores"
        )
    return name


def short_digest(*parts: str) -> str:
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()[:16]


class StorageRoot(Folder):
    """A root directory containing table directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.uri = self._files.makeQualified(self._at("")).toString()
        self._signature = short_digest(application_id(spark), self.uri)
        self._own_declaration = TABLE_METADATA_GLOB.replace("*", self._signature)

    def signatures(self, name: str) -> list[str]:
        return self.matching(name, TABLE_METADATA_GLOB)

    def declaration(self, name: str) -> str | None:
        metadata_files = self.signatures(name)
        return self.read_text(f"{name}/{metadata_files[0]}") if metadata_files else None

    def sign(self, name: str, metadata: str) -> None:
        if not self.contains(f"{name}/{self._own_declaration}"):
            self.add_text(f"{name}/{self._own_declaration}", metadata)

    def is_own(self, name: str) -> bool:
        return self.signatures(name) == [self._own_declaration]

    def staging_name(self) -> str:
        """Return a unique staging directory name for output that must not be visible to readers yet."""
        return f"{STAGED}{self._signature}_{uuid.uuid4().hex}"

    @contextmanager
    def vacating(self, name: str) -> Iterator[None]:
        """Prepare a directory for replacement, archiving it on entry unless this application is its only writer.

        Non-table files, such as a README, are moved to temporary sibling paths and restored on exit.
        """
        non_table_entries = [
            entry
            for entry in self.matching(name, NON_DATA_FILE_GLOB)
            if not TABLE_ENTRY_PATTERN.fullmatch(entry)
        ]
        temp_prefix = f"_{name}-{uuid.uuid4().hex}"
        for entry in non_table_entries:
            self.move(f"{name}/{entry}", f"{temp_prefix}-{entry}")
        try:
            if not self.is_own(name):
                self.set_aside(name)
            yield
        finally:
            for entry in non_table_entries:
                self.add_folder(name)
                self.move(f"{temp_prefix}-{entry}", f"{name}/{entry}")

    def replace(self, name: str, staging_dir: str) -> None:
        """Replace a directory with a staging directory that is not registered in any catalog."""
        with self.vacating(name):
            if self.is_own(name):
                self._remove(name)
            self.move(staging_dir, name)

    def set_aside(self, name: str) -> None:
        if self.contains(name):
            archive_path = f"{SUPERSEDED}/{uuid.uuid4().hex}/{name}"
            self.add_folder(posixpath.dirname(archive_path))
            self.move(name, archive_path)

    def leftovers(self) -> list[str]:
        """List archived directories and other applications' unpublished staging directories."""
        own_prefix = f"{STAGED}{self._signature}"
        unpublished = (
            name
            for name in self.names()
            if name.startswith(STAGED) and not name.startswith(own_prefix)
        )
        return [
            *(f"{SUPERSEDED}/{name}" for name in self.names(SUPERSEDED)),
            *unpublished,
        ]
