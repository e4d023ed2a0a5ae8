"""Load vocabulary files for public tokenizers. They are read on the driver and shipped to executors with the job."""

import base64
import os
from pathlib import Path


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to `file_name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return str(Path(folder) / file_name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken file into a mapping from token bytes to rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}
