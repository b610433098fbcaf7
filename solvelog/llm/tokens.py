"""Token ids of whole texts, from any file of the tokenizers library.

Most tokenizers with word ends drop white space, so the ids of a text are the ids of its words in
a row. Words repeat a lot: each is looked up once in a group of texts. Each worker process keeps the ids of
words it has met lately and asks the library only for others. Where the tokenizer sets letters apart from the
marks after them, or ignores case, forms of a word that differ in these count as one. Tokenizers that treat
white space as text encode each text whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from struct import pack
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from solvelog.llm.tables import lasting

#: Bytes of text whose words are looked up together.
GROUP_BYTES = 4 << 20
#: Words that the library encodes in one call; it takes a few hundred bytes for each.
WORDS_AT_ONCE = 20_000
#: The letters of western and central European languages.
LETTERS = "".join(c for c in map(chr, range(0x41, 0x180)) if c.isalpha() and len(c.lower()) == 1 and normalize("NFKC", c) == c)
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def ids_array(ids: list[bytes]) -> pa.Array:
    return pa.array(ids, pa.large_binary())


class KnownWords:
    """The ids of words met lately. Arrow arrays hold them in a fraction of the memory that Python objects take."""

    def __init__(self, learn: Callable[[pa.Array], pa.Array], most: int):
        self._learn, self._most = learn, most
        self._words, self._ids = pa.array([], pa.string()), ids_array([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Once there are too many, only these stay known."""
        places = pc.index_in(words, value_set=self._words)
        unknown = places.is_null()
        new = words.filter(unknown)
        if len(new):
            numbers = np.arange(len(self._words), len(self._words) + len(new), dtype=np.int32)
            places = pc.replace_with_mask(places, unknown, pa.array(numbers))
            self._ids = pa.concat_arrays([self._ids, self._learn(new)])
            self._words = pa.concat_arrays([self._words, new])
        ids = self._ids.take(places)
        if len(self._words) > self._most:
            self._words, self._ids = words, ids
        return ids


def letters_and_marks(words: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Whether each word is letters with nothing but marks after them, and if so, these letters and marks."""
    letters, marks = pc.utf8_rtrim(words, characters=MARKS), pc.utf8_ltrim(words, characters=LETTERS)
    plain = pc.equal(pc.add(pc.binary_length(letters), pc.binary_length(marks)), pc.binary_length(words))
    return pc.and_(plain, pc.greater(pc.binary_length(letters), 0)), letters, marks


def listed(words: pa.Array) -> list[str]:
    """Words without line ends as Python strings, faster than one by one."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py().split("\n") if len(words) else []


class TextEncoder:
    """Texts (UTF-8) to ids, given as little-endian unsigned 32-bit integers with `end_id` last."""

    def __init__(self, path: str, end_id: int, most_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._end = pack("<I", end_id)
        alone = self._encode(["one", "two"])
        self._by_word = self._encode([" one \n\ttwo "]) == [b"".join(alone)]
        # Words of LETTERS can skip the tokenizer's first steps, if these turn letter after letter into
        # others and split nothing.
        self._letters: dict[int, str] = {}
        self._split = self._tokenizer.pre_tokenizer
        normal = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        self._first_steps = lambda text: [piece for piece, _ in self._split.pre_tokenize_str(normal(text))]
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        if self._by_word and self._split and not pc.any(letters_and_marks(pa.array(added, pa.string()))[0]).as_py():
            each = [self._first_steps(letter) for letter in LETTERS]
            if all(len(pieces) == 1 for pieces in each) and self._first_steps(LETTERS) == ["".join(p for p, in each)]:
                self._letters = {ord(letter): piece for letter, (piece,) in zip(LETTERS, each)}
        self._rest = Tokenizer(self._tokenizer.model)  # both share the model's memory
        self._marks: dict[str, bytes | None] = {"": b""}
        # Tokens that only the end of a word has tell the words apart when many are encoded in one call.
        if suffix := getattr(self._rest.model, "end_of_word_suffix", None):
            vocabulary = self._rest.get_vocab()
            self._closes = np.zeros(max(vocabulary.values()) + 1, bool)
            self._closes[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        else:
            self._closes = None
        self._ids_of_stems = KnownWords(self._encode_stems, most_words)
        self._ids_of_others = KnownWords(lambda words: ids_array(self._encode(listed(words))), most_words)

    def __call__(self, texts: pa.Array | list[bytes | None]) -> Iterator[bytes]:
        """One item per text; a null text counts as empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.binary())
        texts = texts.cast(pa.string()).fill_null("")
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // GROUP_BYTES
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_group(texts.slice(start, end - start))

    def _encode_group(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [ids + self._end for ids in self._encode(texts.to_pylist())]
        words = pc.ascii_split_whitespace(texts)
        found = words.values.dictionary_encode()
        ids = self._ids_of_words(found.dictionary).take(found.indices)
        whole = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [ids + self._end for ids in whole.to_pylist()]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        if not self._letters:
            return self._ids_of_others(words)
        plain, letters, marks = letters_and_marks(words)
        marks = marks.filter(plain).dictionary_encode()
        apart = ids_array([self._marks_alone(found) for found in marks.dictionary.to_pylist()]).take(marks.indices)
        plain = pc.replace_with_mask(plain, plain, apart.is_valid())
        stems = letters.filter(plain).dictionary_encode()
        ids = self._ids_of_stems(stems.dictionary).take(stems.indices)
        ids = pc.binary_join_element_wise(ids, apart.drop_null(), ids_array([b""])[0])
        others = self._ids_of_others(words.filter(pc.invert(plain)))
        first = plain.to_numpy(zero_copy_only=False)
        places = np.where(first, np.cumsum(first), len(ids) + np.cumsum(~first)) - 1
        return pa.concat_arrays([ids, others]).take(pa.array(places))

    def _marks_alone(self, marks: str) -> bytes | None:
        """The ids of marks after a word, if the tokenizer sets them apart from it; otherwise None."""
        if marks not in self._marks:
            if len(self._marks) > 10_000:
                return None
            apart = self._first_steps(f"one{marks}") == [*self._first_steps("one"), *self._first_steps(marks)]
            self._marks[marks] = self._encode([marks])[0] if apart else None
        return self._marks[marks]

    def _encode_stems(self, words: pa.Array) -> pa.Array:
        """The ids of words of LETTERS."""
        ids = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            stems = "\n".join(listed(words.slice(at, WORDS_AT_ONCE))).translate(self._letters).split("\n")
            stems = pa.array(stems, pa.string()).dictionary_encode()
            ids.append(self._encode_pieces(listed(stems.dictionary)).take(stems.indices))
        return pa.concat_arrays(ids)

    def _encode_pieces(self, stems: list[str]) -> pa.Array:
        """The ids of words that have been through the tokenizer's first steps."""
        if self._closes is not None:
            whole = self._rest.encode_batch_fast([stems], is_pretokenized=True, add_special_tokens=False)[0]
            ids = np.array(whole.ids, "<u4")
            ends = 4 * (np.flatnonzero(self._closes[ids]) + 1)
            if len(ends) == len(stems) and ends[-1] == ids.nbytes:
                offsets = np.insert(ends, 0, 0)
                return pa.Array.from_buffers(pa.large_binary(), len(stems), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        return ids_array(self._encode(stems, self._rest))

    def _encode(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [pack(f"<{len(ids)}I", *ids) for ids in (one.ids for one in found)]


@lasting
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The encoder of this worker process, which outlives a task."""
    return TextEncoder(path, end_id)
