"""Cached word-level encoding for tokenizers that discard whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import concat_lists, split_words

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Larger slices contain fewer distinct words per byte.
SLICE_BYTES = 4 << 20


class WordCache:
    """Caches token ids per word, so ``encode_words`` only receives cache misses.

    When the cache exceeds ``max_bytes``, all words outside the current batch are evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.StringArray], pa.ListArray],
        max_bytes: int = 40 << 20,
    ) -> None:
        self.encode_words = encode_words
        self.max_bytes = max_bytes
        self.known = pa.record_batch(
            {"word": pa.array([], "str"), "ids": pa.array([], TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        words, offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        return concat_lists(
            self._look_up(dict_array.dictionary).take(dict_array.indices), offsets
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        indices = pc.index_in(self.known["word"], words)
        hits = self.known.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self.encode_words(new_words)}
        )

        retained_entries = hits if self.known.nbytes > self.max_bytes else self.known
        self.known = pa.concat_batches([retained_entries, new_entries])
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([hits["ids"], new_entries["ids"]]).take(order)
