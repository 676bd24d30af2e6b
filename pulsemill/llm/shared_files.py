"""Multi-member gzip files that tasks write and read directly on any PyArrow filesystem."""

import hashlib
import uuid
import zlib

import pyarrow as pa

from pulsemill.sources.files import resolve_filesystem

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4


class GzipMemberWriter:
    """Writes each chunk as a separate gzip member so that it can be read independently.

    Data goes to a temporary file that is renamed to its content hash on completion. A failed task
    therefore leaves no partial file under a final name, and retries are idempotent.
    """

    def __init__(self, directory: str) -> None:
        self._files, self._folder = resolve_filesystem(directory)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def add(self, chunk: bytes) -> tuple[int, int]:
        """Append a chunk and return the offset and length of its gzip member."""
        member = zlib.compress(chunk, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash and return the new name."""
        self._stream.close()
        name = self._digest.hexdigest()[:32] + suffix
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access with `read_member`."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
