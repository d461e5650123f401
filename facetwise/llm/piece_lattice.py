"""SentencePiece tokenization using a Viterbi search that reuses work across common prefixes.

Iterating over sorted words is equivalent to a depth-first traversal of their trie. A prefix's forward scores
do not depend on what follows it, so the traversal keeps them on a stack and scores each trie node once.

In a unigram model, a piece's score is its log-probability. In a BPE model, scores are merge priorities, and
maximizing their sum does not reproduce the BPE output. However, a piece sequence is the BPE output if and only
if every adjacent pair, re-encoded on its own, yields the same two pieces. A BPE transition therefore scores 0
where that holds and -inf elsewhere, and the same search finds the only valid path.
"""

import math

from sentencepiece import SentencePieceProcessor

# The symbol SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"
# In a unigram model, an unknown character scores this much less than the rarest piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Return a piece-to-ID mapping that excludes control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(i): i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    }


class PieceLattice:
    """Viterbi encoder for a unigram or BPE model. Rejects models with user-defined symbols or multi-word pieces."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._ids = get_text_piece_ids(model)
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            or ("\n" in piece and piece != "\n")
            for piece in self._ids
        ):
            raise ValueError("The model has pieces that span words or lines")
        self._merges = _is_bpe(model)
        # User-defined symbols score 0. The only other piece with that score is the first merge of a BPE model.
        if list(self._scores.values()).count(0) > self._merges:
            raise ValueError("The model has user-defined symbols")

        self._longest = max(map(len, self._ids))
        self._unknown_id, self._unknown_score = (
            model.unk_id(),
            min(self._scores.values()) - _UNKNOWN_PENALTY,
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = byte_ids if model.is_byte(byte_ids[0]) else None
        self._judged_pairs: dict[str, bool] = {}

    def encode(self, words: list[str]) -> list[tuple[int, ...]]:
        """Return the piece IDs for each word. Words must already include their boundary markers."""
        encoded: list[tuple[int, ...]] = [()] * len(words)
        # Best score and last piece on the best path for each prefix of the current word, indexed by prefix length.
        forward_scores = [0.0]
        last_pieces = [""]
        prev_word = ""
        for index in sorted(range(len(words)), key=words.__getitem__):
            word, common_prefix_len = words[index], 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                common_prefix_len += 1
            del (
                forward_scores[common_prefix_len + 1 :],
                last_pieces[common_prefix_len + 1 :],
            )
            self._extend(word, forward_scores, last_pieces)
            encoded[index], prev_word = self._trace_back(last_pieces), word
        return encoded

    def _extend(
        self, word: str, forward_scores: list[float], last_pieces: list[str]
    ) -> None:
        """Score the prefixes of ``word`` that are not yet on the stack."""
        vocab, max_piece_len = self._ids, self._longest
        score_transition = self._merge_step if self._merges else self._unigram_step
        for end in range(len(forward_scores), len(word) + 1):
            best_score, best_piece = -math.inf, ""
            for start in range(end - max_piece_len if end > max_piece_len else 0, end):
                piece = word[start:end]
                if piece in vocab or start == end - 1:
                    score = forward_scores[start] + score_transition(
                        last_pieces[start], piece
                    )
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if best_score == 0:
                            break
            forward_scores.append(best_score)
            last_pieces.append(best_piece)

    def _trace_back(self, last_pieces: list[str]) -> tuple[int, ...]:
        reversed_ids, end = [], len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                ]
            elif reversed_ids[-1:] != [self._unknown_id]:
                reversed_ids.append(self._unknown_id)
        return tuple(reversed_ids[::-1])

    def _unigram_step(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, prev_piece: str, piece: str) -> float:
        cache_key = f"{prev_piece} {piece}"
        is_valid = self._judged_pairs.get(cache_key)
        if is_valid is None:
            if len(self._judged_pairs) >= _PAIR_CACHE_SIZE:
                self._judged_pairs.clear()
            is_valid = self._judged_pairs[cache_key] = self._merge_into_themselves(
                prev_piece, piece
            )
        return 0.0 if is_valid else -math.inf

    def _merge_into_themselves(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE-encoding the concatenated pieces yields the same pieces.

        Merges are applied in priority order, with ties going to the leftmost pair.
        """
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            symbols[best_index] += symbols.pop(best_index + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Return whether the model is BPE.

    SentencePiece does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False
