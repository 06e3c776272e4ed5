"""Answers kept while a task runs, so that a lost task's work is not paid for again."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyarrow import fs


class CallJournal:
    """One small file for every answered question, under a folder that all executors share.

    ``folder`` is a path or an address that Arrow can open (``file``, ``hdfs``, ``s3``, ``gs``).
    A file appears whole or not at all: it is written under another name first.
    """

    def __init__(self, folder: str):
        self.files, self.root = fs.FileSystem.from_uri(folder)

    def _path(self, question: tuple[str, str]) -> str:
        name = hashlib.sha256(json.dumps(question).encode()).hexdigest()
        return f"{self.root}/{name[:2]}/{name}.json"

    def answer(self, question: tuple[str, str]) -> dict | None:
        """What was kept for a question, or None if it has no answer yet."""
        path = self._path(question)
        if self.files.get_file_info(path).type != fs.FileType.File:
            return None
        with self.files.open_input_stream(path) as file:
            return json.loads(file.read())

    def keep(self, question: tuple[str, str], answer: dict) -> None:
        path = self._path(question)
        self.files.create_dir(path.rpartition("/")[0], recursive=True)
        draft = f"{path}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(draft) as file:
            file.write(json.dumps(answer).encode())
        self.files.move(draft, path)
