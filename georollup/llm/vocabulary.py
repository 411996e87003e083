"""Load public byte-level vocabularies from tiktoken rank files."""

from __future__ import annotations

import base64
import os
from pathlib import Path

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the mapping from token bytes to rank. The default file is in ``$TOKENIZER_DIR``.

    The file is read only on the driver. It must contain all 256 single-byte tokens.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{file} does not hold all 256 single bytes")
    return ranks
