"""Corpus table schemas and tokenizer file paths."""

import os
from pathlib import Path

from barsmith.schemas import INT, LONG, STRING, define_table

DOCUMENTS = define_table(
    "documents", doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABELS = define_table("labels", doc_id=LONG, quality=INT, toxic=INT)
PAGES = define_table("pages", page_id=LONG, url=STRING, html=STRING)

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file does not need to exist on executors.
    """
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)
