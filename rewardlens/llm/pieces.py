"""The pieces of a SentencePiece vocabulary as a trie, with unigram log-probabilities.

SentencePiece vocabularies of the byte-pair kind rank their pieces but give
them no probabilities.  A piece gets the probability that Zipf's law gives its
rank.  Characters without a piece fall back to their UTF-8 bytes, and so does
U+2581, which would otherwise decode to a space.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import sentencepiece

PRE_TOKEN = re.compile(r" +[^ ]*|[^ ]+")


class Numbers(dict):
    """Numbers keys in the order of their first look-up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@dataclass(frozen=True)
class Pieces:
    """A trie in arrays.

    The child of node n by the character numbered c is in the slot base[n] + c,
    if that slot's owner is n.  Characters that no piece has are numbered 0.
    """

    numbers: np.ndarray  # of each code point
    base: np.ndarray
    owner: np.ndarray
    children: np.ndarray
    piece: np.ndarray  # of each node: the id of the piece that ends there, or -1
    log_prob: np.ndarray  # of each node's piece
    first_byte: int  # id of the piece for byte 0
    byte_log_prob: float
    texts: list[bytes]  # what each id decodes to
    longest: int  # characters of the longest piece

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Each node's child by its character, -1 where it has none."""
        slot = self.base[nodes] + self.numbers[chars]
        return np.where(self.owner[slot] == nodes, self.children[slot], -1)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.texts[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def model_path() -> str:
    """The vocabulary file used when the caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(path: str | None = None) -> Pieces:
    """Read the vocabulary file ``path`` on the Spark driver."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or model_path())
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    first_byte = model.piece_to_id("<0x00>")
    plain.sort(key=lambda i: (-model.get_score(i), i))
    total = np.log((1 / np.arange(1, len(plain) + 2)).sum())
    edges: list[dict[str, int]] = [{}]
    piece, log_prob = [-1], [0.0]
    texts = [b""] * len(ids)
    for byte in range(256):
        texts[first_byte + byte] = bytes([byte])
    for rank, i in enumerate(plain):
        text, node = model.id_to_piece(i).replace("▁", " "), 0
        texts[i] = text.encode()
        for char in text:
            if char not in edges[node]:
                edges[node][char] = len(edges)
                edges.append({})
                piece.append(-1)
                log_prob.append(0.0)
            node = edges[node][char]
        piece[node], log_prob[node] = i, -np.log(rank + 1) - total
    return Pieces(*_slots(edges), np.array(piece), np.array(log_prob), first_byte, -np.log(len(plain) + 1) - total, texts,
                  max(len(model.id_to_piece(i)) for i in plain))


def _slots(edges: list[dict[str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay the nodes' children into one row of slots, nodes with many children first."""
    chars = sorted({c for x in edges for c in x})
    numbers = np.zeros(0x110000, np.int32)
    numbers[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
    owner = np.full(4 * len(edges) + len(chars) + 1, -1)
    children, base, pick = owner.copy(), np.zeros(len(edges), np.int64), np.random.default_rng(0)
    for node in sorted(range(len(edges)), key=lambda n: -len(edges[n])):
        own = numbers[[ord(c) for c in edges[node]]]
        if not len(own):
            break
        at = 0
        while (owner[at + own] >= 0).any():  # few tries, as most slots stay free
            at = int(pick.integers(4 * len(edges)))
        base[node], owner[at + own], children[at + own] = at, node, list(edges[node].values())
    return numbers, base, owner, children


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that no piece reaches across: white space with the word after it.

    A space is put before the text, as SentencePiece does.  Empty texts have no parts.
    """
    return PRE_TOKEN.findall(" " + text) if text else []


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def utf8_length(chars: np.ndarray) -> np.ndarray:
    """Number of UTF-8 bytes of each code point."""
    return 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
