"""SentencePiece encoding and decoding of whole texts with byte-pair models.

A byte-pair encoding has one property that makes merging unnecessary: two pieces can stand side by
side in an encoding exactly if encoding their joined text gives the same two pieces again. So every
prefix of a text has one possible last piece. The encoder walks over all vocabulary pieces that end
at each position (an Aho-Corasick automaton finds them), stores the one that is compatible with the
last piece of the prefix before it, and reads the ids backwards from the end of the text. The work is
linear in the length, also for very long texts without a space.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from colflow.llm.texts import WordEncoder, int_lists, with_text_columns

SPACE = "▁"  # how the vocabulary writes a space
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_COMPATIBILITIES = 500_000  # remembered pairs


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("colflow-each-byte", _replace_each_byte)


class PieceCodec:
    """Encoder and decoder for one model file.

    The model must be of the byte-pair type with byte fallback, leave texts as they are apart from
    writing spaces as U+2581 and adding one in front, and have no user-defined or unused pieces.
    """

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        texts = model.id_to_piece(list(ids))
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)) or any(map(model.is_unused, ids)):
            raise ValueError(f"{model_file}: the model needs byte fallback and no unused pieces")
        if model.encode(" a  bﬁ", out_type=str)[0][0] != SPACE or model.decode(model.encode(" a  ﬁ")) != " a  ﬁ":
            raise ValueError(f"{model_file}: the model must not normalize texts")
        self.rank = {texts[i]: -model.get_score(i) for i in ids if not special[i]}
        self.texts = texts
        self.sizes = list(map(len, texts))
        self.decoded = [b"" if special[i] else texts[i].replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([b])
        self.decoded[model.unk_id()] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for i in ids:
            # A piece whose own text encodes differently never occurs in an encoding.
            if not special[i] and self._merged(texts[i]) == [texts[i]]:
                self.automaton.add_word(texts[i], i)
        self.automaton.make_automaton()
        self._fits: dict[int, bool] = {}
        #: Words can be encoded apart if no piece holds a space after another character.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", t) for t in self.rank)
        self._encode_texts = WordEncoder(self._split, lambda words: [self.encode_word(w) for w in words])

    def _merged(self, text: str) -> list[str]:
        """Encode a short text by the definition: join the best-ranked pair, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether two pieces can stand side by side; remembered in ``_fits``."""
        if len(self._fits) > _COMPATIBILITIES:
            self._fits.clear()
        a, b = self.texts[left], self.texts[right]
        fits = self._fits[left * len(self.texts) + right] = self._merged(a + b) == [a, b]
        return fits

    def _split(self, text: str) -> list[str]:
        text = SPACE + text.replace(" ", SPACE)
        return _WORDS.findall(text) if self.by_word else [text]

    def encode_word(self, word: str) -> list[int]:
        """The ids of a stretch of text in the vocabulary's spelling."""
        last = [-1] * (len(word) + 1)  # per prefix: its last piece, -1 for a character without a piece
        sizes, known, pieces = self.sizes, self._fits.get, len(self.texts)
        for end, piece in self.automaton.iter(word):
            if last[end + 1] < 0:
                left = last[end + 1 - sizes[piece]]
                if left >= 0 and (fits := known(left * pieces + piece)) is not True and (fits is False or not self._fit(left, piece)):
                    continue
                last[end + 1] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(piece)
                end -= sizes[piece]
        return ids[::-1]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and the count of each text."""
        return self._encode_texts(texts)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; a byte that is not valid UTF-8 becomes U+FFFD."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "colflow-each-byte")
        return text[1:] if ids and text[:1] == " " and self.texts[ids[0]][0] == SPACE else text


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    return PieceCodec(model_file)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names on each machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_pieces(
    df: DataFrame, text: str = "text", model: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None, decode: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``piece_ids`` (array of int) and, with ``decode``, ``decoded_text``.

    Ids are those of the sentencepiece library without begin and end ids. A null or empty text has no
    ids and decodes to an empty text. Repeated rows give repeated results; columns named like the new
    ones are replaced. ``keep`` names the columns to carry along (default: all).
    """
    fields = [T.StructField("piece_ids", T.ArrayType(T.IntegerType(), True))]
    fields += [T.StructField("decoded_text", T.StringType())] * decode

    def start():
        codec = piece_codec(tokenizer_file(model, tokenizer_dir))

        def compute(texts, _):
            ids, sizes = codec.encode(texts)
            out = [int_lists(ids, sizes)]
            if decode:
                flat, ends = ids.tolist(), np.cumsum(sizes).tolist()
                out.append([codec.decode(flat[a:b]) for a, b in zip([0, *ends], ends)])
            return out

        return compute

    return with_text_columns(df, text, fields, start, keep)
