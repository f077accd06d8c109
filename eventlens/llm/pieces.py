"""SentencePiece encoding by a Viterbi pass that words with a common prefix share."""

from __future__ import annotations

import functools
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus

MARK = "▁"
# Memory for the words whose pieces a task remembers before it starts afresh, and what each
# word takes besides its characters.
CACHED_BYTES = 120_000_000
WORD_BYTES = 200
# Neighbouring pieces whose verdict a task remembers before it starts afresh.
CACHED_PAIRS = 300_000
# Characters of text whose words are split together.
GROUPED_CHARACTERS = 4_000_000
MODEL_FILE = "piece_bpe_32k.model"


class Vocabulary:
    """Pieces, scores and the split of words into pieces.

    With ``merges`` the scores are merge ranks (a BPE model). A split is then right exactly if
    each two neighbours, merged from scratch, stay apart as they are; a prefix has one such
    split, so the forward pass keeps one state per prefix, as it does for a unigram model,
    where the state is the best sum of scores.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], unknown: int = 0,
                 merges: bool = True):
        self.pieces, self.byte_ids, self.unknown, self.merges = pieces, byte_ids, unknown, merges
        self.longest = max(map(len, pieces), default=1)
        # Length of the longest piece with the given last two characters.
        self.reach: dict[str, int] = {}
        for piece in pieces:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 1))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, list[str]] = {}
        self.codes = {piece: array("i", [i]).tobytes() for piece, (i, _) in pieces.items()}
        self.floor = min((s for _, s in pieces.values()), default=0.0) - 10.0
        if any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in pieces):
            raise ValueError("pieces reach across words; this encoder splits texts at words")

    @classmethod
    def load(cls, model: bytes, merges: bool = True) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        usual, by_byte = {}, {}
        for i in range(source.get_piece_size()):
            if source.is_byte(i):
                by_byte[int(source.id_to_piece(i)[3:5], 16)] = i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                usual[source.id_to_piece(i)] = (i, source.get_score(i))
        return cls(usual, [by_byte[b] for b in range(256)] if by_byte else [], source.unk_id(), merges)

    def halves(self, piece: str) -> list[str]:
        """The two parts that merge last into a piece; more if merging does not lead to it.

        The best-scored neighbours merge first, the leftmost of equals.
        """
        if piece not in self.parts:
            parts = list(piece)
            while len(parts) > 2:
                found = [self.pieces.get(a + b, (0, -math.inf))[1] for a, b in zip(parts, parts[1:])]
                best = max(found)
                if best == -math.inf:
                    break
                where = found.index(best)
                parts[where:where + 2] = [parts[where] + parts[where + 1]]
            self.parts[piece] = parts
        return self.parts[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as they are; ``left`` is empty at the start.

        Their merges are undone, the latest first. The pieces stay apart if the parts that touch
        would at no point have merged before the merge that was undone.
        """
        if len(self.halves(right)) > 2:
            return False
        latest, first_of_equals = -math.inf, True
        while left:
            across = self.pieces.get(left + right, (0, -math.inf))[1]
            if across > latest or (across == latest > -math.inf and first_of_equals):
                return False
            if len(left) == len(right) == 1:
                break
            of_left, of_right = (self.pieces[p][1] if len(p) > 1 else math.inf for p in (left, right))
            if of_right <= of_left:
                latest, first_of_equals, right = of_right, True, self.halves(right)[0]
            else:
                latest, first_of_equals, left = of_left, False, self.halves(left)[1]
        return True

    def split(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Pieces of each word. Sorted words walk their trie depth-first: ``last`` and ``score``
        hold the forward state of every prefix of the current word, the last piece of its split
        and the split's score, and the part that the next word shares is kept."""
        last, score, before = [""], [0.0], ""
        advance = self._merge_state if self.merges else self._best_state
        for word in words:
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:], score[shared + 1:]
            advance(word, shared + 1, last, score)
            before, end, found = word, len(word), []
            while end:
                found.append(last[end])
                end -= len(found[-1])
            yield word, found[::-1]

    def _merge_state(self, word: str, first: int, last: list[str], score: list[float]) -> None:
        """Extend the states of a BPE model: the one piece that stays apart from the one before."""
        pieces, pairs, reach = self.pieces, self.pairs, self.reach
        for end in range(first, len(word) + 1):
            longest = reach.get(word[end - 2:end], 1) if end > 1 else 1
            for start in range(end - longest if end > longest else 0, end):
                piece = word[start:end]
                if piece in pieces:
                    apart = pairs.get((last[start], piece))
                    if apart is None:
                        apart = pairs[last[start], piece] = self.stay_apart(last[start], piece)
                    if apart:
                        break
            else:
                piece = word[end - 1]
            last.append(piece)
            score.append(0.0)

    def _best_state(self, word: str, first: int, last: list[str], score: list[float]) -> None:
        """Extend the states of a unigram model: the piece that gives the best sum of scores."""
        for end in range(first, len(word) + 1):
            options = [(score[end - 1] + self.floor, word[end - 1])]
            for start in range(max(0, end - self.longest), end):
                if found := self.pieces.get(word[start:end]):
                    options.append((score[start] + found[1], word[start:end]))
            best = max(options)
            last.append(best[1])
            score.append(best[0])

    def code(self, piece: str) -> bytes:
        """The ids of a piece or of an unknown character, as 32-bit numbers."""
        if piece not in self.codes:
            return array("i", [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]).tobytes()
        return self.codes[piece]


def marked_words(text: str) -> list[str]:
    """The text with a leading mark and marks for spaces, cut where no piece can reach across."""
    return re.findall(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+", MARK + text.replace(" ", MARK)) if text else []


class Encoder:
    """Encodes batches of texts; the ids of words seen before are remembered up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        group, held = [], 0
        for text in texts:
            group.append(marked_words(text or ""))
            held += len(text or "")
            if held > GROUPED_CHARACTERS:
                yield from self._encode(group)
                group, held = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if self.held > CACHED_BYTES:
            self.known, self.held = {}, 0
        if len(self.vocabulary.pairs) > CACHED_PAIRS:
            self.vocabulary.pairs.clear()
        code = self.vocabulary.code
        for word, pieces in self.vocabulary.split(sorted(set().union(*group).difference(self.known))):
            self.known[word] = ids = b"".join(map(code, pieces))
            self.held += WORD_BYTES + len(word) + len(ids)
        for words in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)


class PieceBytes(dict):
    """Bytes by piece id; other ids read as the sign for an unknown piece."""

    def __missing__(self, piece: int) -> bytes:
        return b" \xe2\x81\x87 "


class Decoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = PieceBytes()
        self.bytes |= {i: piece.replace(MARK, " ").encode() for piece, (i, _) in vocabulary.pieces.items()}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@functools.lru_cache(maxsize=1)
def coders(model: bytes) -> tuple[Encoder, Decoder]:
    """Encoder and decoder of a model. Python workers outlive their tasks, so the next task of a
    worker finds the words that the one before has split."""
    vocabulary = Vocabulary.load(model)
    return Encoder(vocabulary), Decoder(vocabulary)


def model_bytes(path: str | None = None) -> bytes:
    """The model file; by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """(doc_id, pieces, round_trip) of every row of ``docs``.

    ``pieces`` are the model's ids of the whole text, empty for a null or empty one.
    ``round_trip`` says whether decoding them gives the text again. That fails only where a
    text holds the space mark itself, which the model reads as a space.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decoder = coders(shipped.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                ids = list(encoder.encode(part["text"]))
                same = [decoder.decode(i.tolist()) == (t or "") for i, t in zip(ids, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "pieces": ids, "round_trip": same})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col(f"`{column}`").alias("text"))
            .mapInPandas(encode, f"doc_id {kind}, pieces array<int>, round_trip boolean"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document."""
    encoded = encode_texts(read_corpus(spark, base_dir, "documents"), model_bytes())
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "round_trip", "pieces")
