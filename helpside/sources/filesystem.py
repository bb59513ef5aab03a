"""File listing and small-file I/O for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import batched
from string import punctuation
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

_SCRATCH_FOLDERS: ContextVar[list[tuple] | None] = ContextVar(
    "scratch_folders", default=None
)
_LINES_PER_WRITE = 10_000
_HIDING = ("_", ".")
# The characters that Hadoop escapes in the URI of a path.
_ESCAPED = re.compile(r"[^\w\-!.~'()*,;:$&+=@\xa1-\U0010ffff]|\s")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match ``pattern``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_top_level_entries(
    spark: SparkSession, pattern: str
) -> Iterator[tuple[str, bool, bool]]:
    """Yield ``(uri, is_hidden, is_folder)`` for folders and empty or hidden files in ``pattern``.

    Traverse the yielded folders with ``make_skipped_file_walker``. Folders that only Hadoop can
    open are traversed here on the driver instead, since Python tasks cannot access them.
    """
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)

    def walk(
        folder, is_parent_hidden: bool, is_top_level: bool
    ) -> Iterator[tuple[str, bool, bool]]:
        entries = filesystem.listStatusIterator(folder)
        while entries.hasNext():
            entry = entries.next()
            path = entry.getPath()
            is_hidden = is_parent_hidden or path.getName().startswith(_HIDING)
            if not entry.isDirectory():
                if is_hidden or not entry.getLen():
                    yield path.toUri().toString(), is_hidden, False
            elif is_top_level and _opens_in_arrow(uri := path.toUri().toString()):
                yield uri, is_hidden, True
            else:
                yield from walk(path, is_hidden, False)

    for root in filesystem.globStatus(hadoop_path) or []:
        yield from walk(root.getPath(), False, True)


def make_skipped_file_walker() -> Callable[[str, bool], Iterator[tuple[str, bool]]]:
    """Return a function that recursively yields ``(uri, is_hidden)`` for empty or hidden files.

    A file is hidden if its name, or that of an enclosing folder, starts with ``_`` or ``.``. The
    function is serialized by value, so executors do not need this package installed.
    """

    def walk(folder_uri: str, is_parent_hidden: bool) -> Iterator[tuple[str, bool]]:
        filesystem, folder = fs.FileSystem.from_uri(quote(folder_uri, safe=punctuation))
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            name = entry.base_name
            # Hadoop writes checksum files next to local files and omits them from its listings.
            if (
                filesystem.type_name == "local"
                and name.startswith(".")
                and name.endswith(".crc")
            ):
                continue
            uri = f"{folder_uri}/{_ESCAPED.sub(lambda match: quote(match[0]), name)}"
            is_hidden = is_parent_hidden or name.startswith(_HIDING)
            if entry.type == fs.FileType.Directory:
                yield from walk(uri, is_hidden)
            elif entry.is_file and (is_hidden or not entry.size):
                yield uri, is_hidden

    return walk


def _opens_in_arrow(folder_uri: str) -> bool:
    """Return whether this is a local or HDFS folder that PyArrow can open.

    Other stores are excluded because their mounts, endpoints or credentials come from the Spark
    configuration.
    """
    if not folder_uri.startswith(("file:", "hdfs:")):
        return False
    try:
        filesystem, folder = fs.FileSystem.from_uri(quote(folder_uri, safe=punctuation))
        return filesystem.get_file_info(folder).type == fs.FileType.Directory
    except (ArrowException, OSError):
        return False


def get_next_numbered_path(spark: SparkSession, prefix: str) -> tuple[int, str]:
    """Return the next sequence number for ``prefix`` (highest existing plus one) and its path."""
    used_numbers = [
        int(re.search(r"\d+$", path)[0]) for path in glob(spark, f"{prefix}*[0-9]")
    ]
    next_number = max(used_numbers, default=0) + 1
    return next_number, f"{prefix}{next_number:06d}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless it exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write ``lines`` to a new file in batches, so the input can be arbitrarily large."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        for batch in batched(lines, _LINES_PER_WRITE):
            stream.write("".join(f"{line}\n" for line in batch).encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    if (temp_folders := _SCRATCH_FOLDERS.get()) is not None:
        temp_folders.append((filesystem, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temp folders this thread creates inside the block as soon as the block exits."""
    temp_folders: list[tuple] = []
    token = _SCRATCH_FOLDERS.set(temp_folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for filesystem, hadoop_path in temp_folders:
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)
