"""Files that tasks write to and read from a shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; a folder without a scheme is a local path."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)
    return fs.LocalFileSystem(), folder


def write_file(folder: str, name: str, parts: list[bytes]) -> None:
    """Writes a file under a name of its own first, so that a repeated task never leaves half a file."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex[:8]}"
    with system.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    system.move(draft, f"{path}/{name}")
