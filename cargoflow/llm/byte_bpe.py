"""Byte-level BPE through a sentencepiece model made directly from a rank vocabulary."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

# How the rank vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pre-tokens that a worker remembers; beyond it, it starts anew.
REMEMBERED = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank per line) in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


def byte_letters() -> dict[int, str]:
    """A printable character for every byte: itself where it is visible Latin-1, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialised BPE model whose piece i is token i, its bytes written as letters and scored -i.

    The best-scored merge is then the one of lowest rank.  Normalisation is
    the identity, and no space is added or removed.  The unknown piece that
    the format demands stands after all tokens and is never used, since every
    single byte is a token.
    """
    letters = byte_letters()
    missing = set(range(256)) - {t[0] for t in tokens if len(t) == 1}
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type = model_pb2.TrainerSpec.BPE
    spec.vocab_size = len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(tokens), -1, -1, -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


class PreTokens(dict):
    """Packed ids (little-endian, 32 bits) by pre-token, found when first asked for."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.letters = {b: letter for b, letter in enumerate(byte_letters().values())}
        self.whole = {self.pieces.id_to_piece(i): i for i in range(self.pieces.get_piece_size() - 1)}

    def __missing__(self, token: str) -> bytes:
        word = token.encode().decode("latin-1").translate(self.letters)
        rank = self.whole.get(word)  # a pre-token that is a token needs no merging
        ids = [rank] if rank is not None else self.pieces.encode(word)
        packed = self[token] = np.array(ids, "<u4").tobytes()
        return packed


@lru_cache(maxsize=2)
def _pre_tokens(model: bytes) -> PreTokens:
    return PreTokens(model)


@lru_cache(maxsize=2)
def _token_bytes(model: bytes) -> list[bytes]:
    """Bytes of every id, from the letters of its piece."""
    back = {ord(letter): b for b, letter in byte_letters().items()}
    pieces = model_pb2.ModelProto.FromString(model).pieces
    return [p.piece.translate(back).encode("latin-1") for p in pieces[:-1]]


def encode_column(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers; null gives no ids."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        known, split = _pre_tokens(model), regex.compile(pattern).findall
        packed = []
        for text in texts:
            packed.append(b"".join([known[t] for t in split(text)]) if text else b"")
            if len(known) > REMEMBERED:
                known.clear()
        return pd.Series(packed, dtype=object)

    return encode(text)


def decode_column(ids: Column, model: bytes) -> Column:
    """The bytes that packed ids stand for."""

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        token = _token_bytes(model).__getitem__
        return pd.Series([b"".join(map(token, np.frombuffer(p, "<u4").tolist())) if p else b"" for p in packed], dtype=object)

    return decode(ids)
