"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as file:///a, hdfs://host/a or s3://bucket/a."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A URI in folder that no other task or attempt uses, with its file system and path."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store, path
