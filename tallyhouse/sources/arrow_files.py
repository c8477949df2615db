"""Direct file access from tasks, for operations that Spark's readers and writers do not support.

Tasks open paths through Arrow, which supports local and network file systems, HDFS and object
stores. As with Spark itself, paths must be accessible from all executors.
"""

import re

from pyarrow.fs import FileSystem


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
