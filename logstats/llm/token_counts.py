"""Token counts of texts under a unigram vocabulary, without building the tokens.

Each word is segmented into the pieces with the highest total score. An Aho-Corasick automaton lists all
pieces that end at each character, and dynamic programming carries only the best score and its number
of pieces. Of equally good segmentations, the one whose last piece is longest wins at every character, which is
the rule of the unigram model of the ``tokenizers`` library.
"""

from __future__ import annotations

import math
import os
import re

import ahocorasick
from pyspark.sql import DataFrame

from logstats.llm.texts import map_texts

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 400_000


class UnigramCounter:
    """Counts the pieces of texts; ``pieces`` maps each piece to its score, with U+2581 for a space."""

    def __init__(self, pieces: dict[str, float], byte_fallback: bool = True) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(pieces.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        #: Words can be counted one by one only if no piece reaches from one word into the next.
        self._by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self._known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Number of pieces in the best segmentation of ``word``."""
        scores, counts, unknown_last = [0.0], [0], [False]
        matches = self._automaton.iter(word)
        match = next(matches, None)
        for end in range(1, len(word) + 1):
            best, count, single, unknown = None, 0, False, False
            while match and match[0] == end - 1:  # longest piece first
                length, score = match[1]
                total = scores[end - length] + score
                if best is None or total > best:
                    best, count = total, counts[end - length] + 1
                single = single or length == 1
                match = next(matches, None)
            if not single:
                total = scores[end - 1] + self._unknown
                if best is None or total > best:
                    best, unknown = total, True
                    if self._byte_fallback:
                        count = counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
                    else:  # neighbouring unknown characters are one piece
                        count = counts[end - 1] + (not unknown_last[end - 1])
            scores.append(best)
            counts.append(count)
            unknown_last.append(unknown)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Number of pieces of a whole text; 0 for null and empty texts."""
        if not text:
            return 0
        if not self._by_word:
            return self.count_word(SPACE + text.replace(" ", SPACE))
        words = text.split(" ")
        if "" in words or SPACE in text:  # runs of spaces belong to the word after them
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        known, total = self._known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                n = self.count_word(SPACE + word)
                if len(word) <= 64:
                    known[word] = n
            total += n
        return total


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with their log probabilities, without its control, unknown and byte pieces.

    A model of merges scores its pieces by minus their rank, most frequent first. Frequencies of pieces about follow Zipf's law, so the piece
    of rank r gets a probability in proportion to 1 / (r + 1). The scores of a unigram model are log probabilities already.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = {
        model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranks = {piece: min(-score, len(scores)) for piece, score in scores.items()}  # pieces that are never merged have a huge rank
    total = sum(1 / (rank + 1) for rank in ranks.values())
    return {piece: -math.log((rank + 1) * total) for piece, rank in ranks.items()}


def count_tokens(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_chars, n_tokens)`` of every text of ``docs``; one row for each input row.

    ``model_file`` is a SentencePiece file at the same path on every machine, by default the 32k piece
    vocabulary in the folder that TOKENIZER_DIR names. Null and empty texts have 0 tokens.
    """

    def load():
        path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        counter = UnigramCounter(load_pieces(path))
        return lambda texts: ([len(t or "") for t in texts], [counter.count(t) for t in texts])

    return map_texts(docs, id_col, text_col, "n_chars bigint, n_tokens bigint", load)
