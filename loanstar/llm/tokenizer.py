"""Loading a tokenizer on the executors from its description.

The caller reads the file once, where it runs, and sends its text along with
the job, so executors need no copy of the file.
"""

from __future__ import annotations

import os
from functools import lru_cache

from tokenizers import Tokenizer


def read_description(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(description: str) -> Tokenizer:
    """One tokenizer per process, on one thread: Spark already runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(description)
