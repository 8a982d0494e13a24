"""A SentencePiece model as a weighted finite-state transducer over the tropical (min, +) semiring.

The transducer is a cascade, composed with each input on the fly:

1. the model's normaliser;
2. the *lexicon*, a trie that consumes the characters of a piece and emits its label. An out-of-vocabulary character
   has a fallback arc, which emits its UTF-8 bytes or the unknown id;
3. for BPE models, the *merge order*: an acceptor whose state is the previous piece.

A unigram piece's weight is its negated score. BPE scores are merge ranks, so summing them would not reproduce the
BPE segmentation. However, a sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of
its own text (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The acceptor
therefore gives those pairs weight 0 and all others infinity. Every prefix of a text has one encoding, so for both
model types the composition has one active state per position, and the shortest path reproduces the model's ids.

User-defined pieces, such as ``<mask>``, have negative weights. In a unigram model they compete with other pieces. In
a BPE model they are never merged, so the lattice is split around their leftmost-longest matches.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.piece_model import (
    ModelType,
    PieceModel,
    PieceType,
    longest_match_pattern,
)
from tickloom.llm.texts import (
    to_list_array,
    flatten_code_points,
    concatenated_ranges,
    dictionary_encode_segments,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Reserved input symbols: end of segment, and any character that appears in no piece.
END, FOREIGN = 0, 1
NO_LABEL = FALLBACK = -1
# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# The unigram score of a user-defined piece, per byte after the first.
USER_DEFINED_BONUS = 0.1
POSITIONS_PER_BATCH = 1 << 16
TABLE_BITS = 21
# The 64-bit golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lexicon:
    """A trie over ``piece_texts``, labelled by list index. The empty string matches the ``FOREIGN`` symbol.

    Arcs are stored at ``base[state] + symbol`` in shared arrays, so a few vectorised gathers advance many inputs.
    """

    def __init__(self, piece_texts: list[str]):
        self.symbols = np.full(0x110000, FOREIGN, np.int32)
        alphabet = [
            ord(character)
            for character, _ in Counter("".join(piece_texts)).most_common()
        ]
        self.symbols[alphabet] = FOREIGN + 1 + np.arange(len(alphabet))
        states, labels = [{}], {}
        for label, piece_text in enumerate(piece_texts):
            state = 0
            for symbol in [
                int(self.symbols[ord(character)]) for character in piece_text
            ] or [FOREIGN]:
                state = states[state].setdefault(symbol, len(states))
                if state == len(states):
                    states.append({})
            labels[state] = label
        self.labels = np.array(
            [labels.get(state, NO_LABEL) for state in range(len(states))], np.int32
        )

        padding = len(alphabet) + 2
        min_symbols, max_symbols = (
            np.array([reducer(arcs, default=0) for arcs in states])
            for reducer in (min, max)
        )
        slots = lengths_to_offsets(max_symbols - min_symbols + 1) + padding
        self.base = (slots[:-1] - min_symbols).astype(np.int32)
        self.source, self.target = np.full((2, slots[-1] + padding), -1, np.int32)
        all_arcs = [
            (state, *arc) for state, arcs in enumerate(states) for arc in arcs.items()
        ]
        source, symbol, target = np.array(all_arcs).T
        (
            self.source[self.base[source] + symbol],
            self.target[self.base[source] + symbol],
        ) = (source, target)

    def arcs(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all pieces starting at ``positions``. Return sorted indices into ``positions`` and matching labels."""
        position_indices = np.arange(len(positions))
        states = np.zeros(len(positions), np.int32)
        matches = []
        while len(position_indices):
            slots = self.base.take(states) + symbols.take(positions)
            active = np.flatnonzero(self.source.take(slots) == states)
            position_indices = position_indices[active]
            positions = positions[active] + 1
            states = self.target.take(slots[active])
            labels = self.labels.take(states)
            accepting = np.flatnonzero(labels != NO_LABEL)
            matches.append((position_indices[accepting], labels[accepting]))
        position_indices, labels = map(np.concatenate, zip(*matches))
        order = np.argsort(position_indices, kind="stable")
        return position_indices[order], labels[order]


class BpePairAcceptor:
    """An acceptor for adjacent BPE pieces. Arcs are computed lazily and cached in a fixed-size hash table."""

    def __init__(self, piece_texts: list[str], scores: dict[str, float]):
        self.spellings, self.scores = piece_texts, scores
        self.known = None

    def allows(self, left_labels: np.ndarray, right_labels: np.ndarray) -> np.ndarray:
        """Return a mask of the label pairs whose arc has weight 0 rather than infinity."""
        if self.known is None:
            self.known = np.full(1 << TABLE_BITS, -1, np.int64)
        pair_keys = left_labels.astype(np.int64) * len(self.spellings) + right_labels
        entries = self.known.take(_hash_to_slots(pair_keys))
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = 2 * new_keys + [
                self._stay_apart(*divmod(key, len(self.spellings)))
                for key in new_keys.tolist()
            ]
            self.known[_hash_to_slots(new_keys)], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stay_apart(self, left_label: int, right_label: int) -> bool:
        """Check whether BPE (highest score first, leftmost on ties) re-encodes the pair's text as the same pieces."""
        pieces = [
            self.spellings[label]
            for label in (left_label, right_label)
            if self.spellings[label]
        ]
        tokens = list("".join(pieces))
        while merges := [
            (-self.scores[left + right], index)
            for index, (left, right) in enumerate(pairwise(tokens))
            if left + right in self.scores
        ]:
            _, index = min(merges)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tokens == pieces


class PieceTransducer:
    """The compiled transducer cascade. Its size depends on the vocabulary, not the corpus."""

    def __init__(self, model: PieceModel):
        self.normaliser = model.normaliser
        self.unknown_id = model.unknown_id
        self.byte_ids = np.array(model.byte_ids, np.int32)
        normal_ids = model.ids_of(PieceType.NORMAL)
        scores = {
            model.pieces[piece_id].text: model.pieces[piece_id].score
            for piece_id in normal_ids
        }
        user_defined = model.normaliser.verbatim
        pieces = [*user_defined, *scores]
        # The last label represents ``FOREIGN`` characters and doubles as the BPE acceptor's start state.
        fallbacks = [*sorted(set("".join(pieces)) - set(pieces)), ""]
        piece_texts = [*pieces, *fallbacks]
        self.lexicon = Lexicon(piece_texts)
        self.outputs = np.array(
            model.ids_of(PieceType.USER_DEFINED)
            + normal_ids
            + [FALLBACK] * len(fallbacks),
            np.int32,
        )
        self.lengths = np.array([max(1, len(piece_text)) for piece_text in piece_texts])
        if model.type == ModelType.BPE:
            # Squaring the length makes a whole user-defined piece cheaper than any path through its substrings.
            self.weights = np.append(
                [-(len(text) ** 2) for text in user_defined],
                np.zeros(len(scores) + len(fallbacks)),
            )
            self.merge_order = BpePairAcceptor(
                [*[""] * len(user_defined), *scores, *fallbacks], scores
            )
            self.never_merged = (
                re.compile(longest_match_pattern(user_defined))
                if user_defined
                else None
            )
        else:
            bonuses = [
                USER_DEFINED_BONUS * (len(text.encode()) - 1) for text in user_defined
            ]
            unknown_score = min(scores.values(), default=0) - UNKNOWN_PENALTY
            self.weights = -np.array(
                [
                    *np.float32(bonuses),
                    *scores.values(),
                    *[unknown_score] * len(fallbacks),
                ],
                float,
            )
            self.merge_order = self.never_merged = None

        code_points, offsets = flatten_code_points(pieces)
        self.joinable = np.zeros(1 << TABLE_BITS, bool)
        self.joinable[
            _bigram_slots(code_points)[np.diff(offsets_to_parent_indices(offsets)) == 0]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, preserving nulls.

        A character bigram that appears in no piece is always a token boundary. The lattice is split at these
        boundaries, and each distinct segment in the batch is encoded only once.
        """
        normalised = [self.normaliser(text) for text in texts.to_pylist()]
        code_points, text_offsets = flatten_code_points(normalised)
        boundaries = self._cuts(normalised, code_points, text_offsets)
        segments = dictionary_encode_segments(code_points, boundaries)
        segment_bytes, byte_offsets = flatten_bytes(segments.dictionary)
        encoded = self._encode_segments(
            segment_bytes.view("<u4"), byte_offsets // 4
        ).take(segments.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        if not len(self.byte_ids):
            ids, offsets = self._merge_unknowns(ids, offsets)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def _cuts(
        self, texts: list[str], code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(_bigram_slots(code_points))
        is_boundary[text_offsets] = True
        if self.never_merged:
            for text, offset in zip(texts, text_offsets.tolist()):
                is_boundary[
                    [
                        offset + position
                        for match in self.never_merged.finditer(text)
                        for position in match.span()
                    ]
                ] = True
        return np.flatnonzero(is_boundary)

    def _encode_segments(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        # States are indices into ``symbols``: one before each character, and one at the end of each segment.
        symbols = np.insert(self.lexicon.symbols.take(code_points), offsets[1:], END)
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        sizes = np.diff(offsets)
        best_labels = self._best_arrivals(symbols, starts, sizes)

        on_path = np.zeros(len(symbols), bool)
        states = starts + sizes
        while len(states):
            on_path[states] = True
            states = states - self.lengths[best_labels[states]]
            states = states[symbols[states - 1] != END]
        piece_ends = np.flatnonzero(on_path)
        ids = self.outputs[best_labels[piece_ends]]
        piece_offsets = np.append(np.searchsorted(piece_ends, starts), len(piece_ends))

        is_fallback = ids == FALLBACK
        if not len(self.byte_ids):
            return to_list_array(
                np.where(is_fallback, np.int32(self.unknown_id), ids), piece_offsets
            )
        fallback_chars = code_points[
            (piece_ends - offsets_to_parent_indices(piece_offsets) - 1)[is_fallback]
        ]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], fallback_chars, "right"
        )
        ids = np.repeat(ids, token_counts)
        ids[ids == FALLBACK] = self.byte_ids[
            np.frombuffer(
                fallback_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return to_list_array(ids, lengths_to_offsets(token_counts)[piece_offsets])

    def _best_arrivals(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the last label on the shortest (Viterbi) path to each state. Ties go to the longer last piece."""
        distances = np.full(len(symbols), np.inf)
        best_labels = np.full(len(symbols), len(self.outputs) - 1, np.int32)
        distances[starts] = 0
        for sources, targets, labels, weights in self._arcs_by_step(
            symbols, starts, sizes
        ):
            candidate_distances = distances[sources] + weights
            is_shorter = candidate_distances < distances[targets]
            if self.merge_order:
                is_shorter &= self.merge_order.allows(best_labels[sources], labels)
            (relaxed_arcs,) = is_shorter.nonzero()
            updated_states = targets[relaxed_arcs]
            distances[updated_states], best_labels[updated_states] = (
                candidate_distances[relaxed_arcs],
                labels[relaxed_arcs],
            )
        return best_labels

    def _arcs_by_step(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the outgoing arcs of every segment's first state, then of every second state, and so on."""
        starts_by_size = starts[np.argsort(-sizes, kind="stable")]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        step_offsets = lengths_to_offsets(active_counts)
        step = 0
        while step < len(active_counts):
            stop = max(
                step + 1,
                np.searchsorted(
                    step_offsets, step_offsets[step] + POSITIONS_PER_BATCH, "right"
                )
                - 1,
            )
            batch_counts = active_counts[step:stop]
            segment_indices = concatenated_ranges(
                np.zeros_like(batch_counts), batch_counts
            )
            positions = starts_by_size[segment_indices] + np.repeat(
                np.arange(step, stop), batch_counts
            )
            position_indices, labels = self.lexicon.arcs(symbols, positions)
            sources = positions[position_indices]
            columns = (
                sources,
                sources + self.lengths.take(labels),
                labels,
                self.weights.take(labels),
            )
            for arc_start, arc_stop in pairwise(
                np.searchsorted(
                    position_indices, lengths_to_offsets(batch_counts)
                ).tolist()
            ):
                yield [column[arc_start:arc_stop] for column in columns]
            step = stop

    def _merge_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into a single id."""
        is_unknown = ids == self.unknown_id
        keep_mask = np.ones(len(ids), bool)
        keep_mask[1:] = ~(
            is_unknown[1:]
            & is_unknown[:-1]
            & (np.diff(offsets_to_parent_indices(offsets)) == 0)
        )
        return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - TABLE_BITS)).view(
        np.int64
    )


def _bigram_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a table slot. Collisions are safe: at worst, a possible split is missed."""
    return (code_points[:-1] * np.uint32(1031) + code_points[1:]) & np.uint32(
        (1 << TABLE_BITS) - 1
    )
