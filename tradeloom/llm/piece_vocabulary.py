"""SentencePiece BPE vocabulary with compatibility checks for adjacent tokens.

BPE starts from single characters and repeatedly merges the adjacent pair that forms the
highest-scoring piece, breaking ties leftmost first. A token sequence is a valid BPE encoding if and
only if re-encoding each adjacent pair in isolation yields the same pair. The encoder and the token
counter both rely on this property to avoid running merges over the full text.
"""

import math
from dataclasses import dataclass, field
from itertools import pairwise

import sentencepiece

_SPACE_MARK = "▁"
_NORMALISER_TEST_TEXT = " A\tﬁ  Ａé "

# One step in a token's merge history: (first symbol, last symbol, rank of the next merge).
Step = tuple[str, str, float]


@dataclass
class PieceVocabulary:
    """Vocabulary of a SentencePiece model, with space markers replaced by plain spaces.

    Attributes:
        ids, ranks: Token ID and merge rank of each regular piece. Lower ranks merge first.
        byte_ids: Fallback token ID for each byte, used for out-of-vocabulary characters.
        surfaces: UTF-8 bytes that each ID decodes to. Empty for control tokens.
    """

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    _histories: dict[str, list[Step]] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load a BPE model with byte fallback whose only normalisation is adding a leading space.

        Raises:
            ValueError: If the model is of any other type, since results would be incorrect.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        if (
            replace_space_markers(model.normalize(_NORMALISER_TEST_TEXT))
            != " " + _NORMALISER_TEST_TEXT
        ):
            raise ValueError(f"{model_path} normalises its input")

        ids, surfaces = {}, []
        for token_id in range(model.get_piece_size()):
            piece = replace_space_markers(model.id_to_piece(token_id))
            if model.is_byte(token_id):
                surfaces.append(bytes([byte_ids.index(token_id)]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                ids[piece] = token_id
                surfaces.append(piece.encode())
        ranks = {piece: -model.get_score(token_id) for piece, token_id in ids.items()}
        if not all(rank.is_integer() for rank in ranks.values()):
            raise ValueError(
                f"{model_path} scores its pieces by likelihood, not by merge order"
            )
        return cls(ids, ranks, byte_ids, surfaces, model.bos_id(), model.eos_id())

    def ids_of(self, token: str) -> list[int]:
        """Return a piece's ID, or the byte fallback IDs for an out-of-vocabulary character."""
        if token in self.ids:
            return [self.ids[token]]
        return [self.byte_ids[byte] for byte in token.encode()]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields exactly these two tokens.

        Each token is a piece or a single character; ``left`` is empty at the start of a text. Both
        merge histories are replayed in rank order to check whether a merge across the token
        boundary would take precedence.
        """
        right_history = self._history(right)
        if not left or not right_history:
            return bool(right_history)
        left_history = self._history(left)
        left_idx = right_idx = 0
        while left_history:
            _, tail, left_rank = left_history[left_idx]
            head, _, right_rank = right_history[right_idx]
            boundary_rank = self.ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                break
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < math.inf:
                left_idx += 1
            else:
                return True
        return False

    def _history(self, token: str) -> list[Step]:
        """Return the merge steps that produce a token, or an empty list if it is unreachable."""
        if len(token) == 1:
            return [(token, token, math.inf)]
        if token not in self._histories:
            self._histories[token] = self._merge(list(token))
        return self._histories[token]

    def _merge(self, symbols: list[str]) -> list[Step]:
        steps = []
        while len(symbols) > 1:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            best_rank = min(ranks)
            if best_rank == math.inf:
                return []
            steps.append((symbols[0], symbols[-1], best_rank))
            merge_idx = ranks.index(best_rank)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return [*steps, (symbols[0], symbols[0], math.inf)]


def replace_space_markers(text: str) -> str:
    """Replace SentencePiece space markers with spaces, which the model treats as equivalent."""
    return text.replace(_SPACE_MARK, " ")


def normalised(text: str) -> str:
    """Normalise as the model does: replace space markers and prepend a space to non-empty text."""
    return " " + replace_space_markers(text) if text else ""
