"""Token tables by word for byte-level BPE files of the tokenizers library.

Byte-level BPE splits a text before it merges, and a space between two other characters
always starts a new piece, as do line breaks with no other white space beside them. Texts are
therefore cut there, each word is worked out once for each Python worker, and a text's result
is its words' results in a row.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable
from functools import cache
from itertools import compress
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS = 1_000_000  # a worker's table forgets words that it hasn't met for a while, so that it holds about this many
WORDS_PER_CALL = 200
_CUT = re.compile(r"(?<=\S) (?=\S)")
_MARKS = re.compile(r"[.,;:!?]+|Ċ")  # Ċ stands for a line break
# The patterns below are for Arrow, whose \s knows ASCII only.
_OTHER_SPACE = r"[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WIDE_SPACE = rf"^ | $|  | \n|\n | {_OTHER_SPACE}|{_OTHER_SPACE} "
_MIXED_BREAK = rf"\n{_OTHER_SPACE}|{_OTHER_SPACE}\n"
# Words of Latin letters, perhaps with marks after them. They split into pieces there, and after each of one or two line breaks.
_SIMPLE = r"^(?: |\n\n?)[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*$"
_MARKED = r"^(?: |\n\n?)[A-Za-zÀ-ÖØ-öø-ÿ]+[!-/:-@\[-`{-~]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def special_strings(path: str) -> re.Pattern | None:
    """Strings that the library takes as one token wherever they stand in a text."""
    added = [token.content for token in load_tokenizer(path).get_added_tokens_decoder().values()]
    return re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None


def byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(others)) for b in range(256))


def matching(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def words_of(texts: list[str]) -> tuple[list[int], pa.Array]:
    """Each text cut at every space between two other characters, as places in `texts` and the words of the text there.

    Most texts are cut before line breaks too; a word after the first begins with a line break only there.
    """
    column = pa.array(texts, pa.large_string())
    apart = matching(column, _WIDE_SPACE)
    cut = pc.if_else(pa.array(matching(column, _MIXED_BREAK)), column, pc.replace_substring_regex(column, r"(\n+)", r" \1"))
    words = pc.split_pattern(cut.filter(pa.array(~apart)), " ")
    plain, wide = np.flatnonzero(~apart).tolist(), np.flatnonzero(apart).tolist()
    return plain + wide, pa.concat_arrays([words, pa.array([_CUT.split(texts[i]) for i in wide], words.type)])


class WordTable:
    """Results by word. `work_out` gives those of new words, each with the space before it, if any."""

    def __init__(self, work_out: Callable[[list[str]], list[bytes]]):
        self.work_out = work_out
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words met before those in `known`; they move there when they are met again

    def recall(self, words: list[str]) -> tuple[list[bytes | None], list[int]]:
        """What is known of each word, and the places of those that are new."""
        found, new = list(map(self.known.get, words)), []
        for i in [i for i, own in enumerate(found) if own is None]:
            if (own := self.older.get(words[i])) is None:
                new.append(i)
            else:
                found[i] = self.known[words[i]] = own
        return found, new

    def results(self, texts: list[str]) -> list[bytes]:
        """Texts share most of their words, so Arrow numbers these and each is looked up once."""
        places, words = words_of(texts)
        starts = words.offsets.to_numpy()
        later = np.ones(len(words.values), dtype=bool)
        later[starts[:-1]] = False
        numbered = words.values.filter(pa.array(later)).dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.older = {}, self.known
        results, new = self.recall(distinct)
        asked = [distinct[i] if distinct[i][0] == "\n" else " " + distinct[i] for i in new]
        for i, own in zip(new, self.work_out(asked)):
            results[i] = self.known[distinct[i]] = own
        firsts = self.work_out(words.values.take(pa.array(starts[:-1])).to_pylist())
        found = pa.array(results + firsts, pa.large_binary())
        numbers = np.empty(len(later), dtype=np.int64)
        numbers[later] = numbered.indices
        numbers[starts[:-1]] = np.arange(len(distinct), len(found))
        _, ends, joined = found.take(pa.array(numbers)).buffers()
        bounds = np.frombuffer(ends, dtype=np.int64)[starts].tolist()
        out = [b""] * len(texts)
        for i, begin, end in zip(places, bounds, bounds[1:]):
            out[i] = joined[begin:end].to_pybytes()
        return out


class TokenIds:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = special_strings(path)
        self.table = WordTable(self._encode_words)
        self.characters = byte_characters()
        # The same merges for text that is already in vocabulary characters, with white space between pieces.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.merger.model._resize_cache(0)  # the table hands over each word once, so the library's own cache only costs time
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # begins with a space

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, text: str) -> str:
        return _MARKS.sub(r" \g<0> ", codecs.charmap_decode(text.encode(), "strict", self.characters)[0]).replace("Ġ", " Ġ")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Letters part from the marks behind them, so words that differ in these marks share the ids of their letters."""
        apart = matching(pa.array(words, pa.large_string()), _MARKED).tolist()
        marked, rest = list(compress(words, apart)), [word for word, own in zip(words, apart) if not own]
        stems = [word.rstrip(punctuation) for word in marked]
        ends = [word[len(stem):] for word, stem in zip(marked, stems)]
        stems_once = list(set(stems))
        keys = [stem.removeprefix(" ") for stem in stems_once]
        found, new = self.table.recall(keys)
        for i, ids in zip(new, self._encode_apart([stems_once[i] for i in new])):
            found[i] = self.table.known[keys[i]] = ids
        of_stems = dict(zip(stems_once, found))
        marks = list(set(ends))
        of_marks = dict(zip(marks, [ids.tobytes() for ids in self._encode(marks)]))
        of_marked, of_rest = (of_stems[stem] + of_marks[end] for stem, end in zip(stems, ends)), iter(self._encode_apart(rest))
        return [next(of_marked if own else of_rest) for own in apart]

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        """Words with one space, in front, go to the library many at a time; their tokens part at the spaces.

        Simple ones go in as pieces, which saves the library most of its work. A line break in front gets a space before it,
        which is a token of its own there and left out afterwards.
        """
        simple, plain, rest = [], [], []
        for i, (word, own) in enumerate(zip(words, matching(pa.array(words, pa.large_string()), _SIMPLE).tolist())):
            (simple if own else plain if word[:1] == " " and word.count(" ") == 1 else rest).append(i)
        out: list[bytes] = [b""] * len(words)
        for i, ids in zip(rest, self._encode([words[i] for i in rest])):
            out[i] = ids.tobytes()
        for own, prepare, tokenizer in ((simple, self._pieces, self.merger), (plain, str, self.tokenizer)):
            groups = [own[i:i + WORDS_PER_CALL] for i in range(0, len(own), WORDS_PER_CALL)]
            for group, ids in zip(groups, self._encode([prepare("".join([words[i] if words[i][0] == " " else " " + words[i] for i in group])) for group in groups], tokenizer)):
                starts = np.flatnonzero(self.opens[ids]).tolist()
                raw = ids.tobytes()
                for i, first, end in zip(group, starts, [*starts[1:], len(ids)]):
                    out[i] = raw[4 * (first + (words[i][0] == "\n")):4 * end]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the library gives them without added special tokens."""
        whole = [i for i, text in enumerate(texts) if self.special and self.special.search(text)]
        out = self.table.results([text if i not in set(whole) else "" for i, text in enumerate(texts)]) if whole else self.table.results(texts)
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = ids.tobytes()
        return out


@cache
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)
