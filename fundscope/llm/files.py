"""Files that tasks write to and read from a folder that all of them share."""

from __future__ import annotations

from pyarrow import fs


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder address, and the folder's path on it."""
    return fs.FileSystem.from_uri(folder)


class Ranges:
    """Byte ranges of the files in a folder; the last file read stays open."""

    def __init__(self, folder: str):
        self.fs, self.path = opened(folder)
        self.name, self.file = None, None

    def open(self, name: str):
        if name != self.name:
            if self.file:
                self.file.close()
            self.name, self.file = name, self.fs.open_input_file(f"{self.path}/{name}")
        return self.file

    def read(self, name: str, start: int, size: int) -> bytes:
        return self.open(name).read_at(size, start)
