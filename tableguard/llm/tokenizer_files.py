"""Locate vocabulary files for public tokenizers, which are not bundled with the library."""

import os

TOKENIZER_DIR = "TOKENIZER_DIR"


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR not in os.environ:
        raise ValueError(
            f"Pass the path of {filename}, or set {TOKENIZER_DIR} to its folder"
        )
    return os.path.join(os.environ[TOKENIZER_DIR], filename)
