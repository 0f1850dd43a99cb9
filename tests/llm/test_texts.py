import re
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from touchback.llm import texts


def hashes(column, breaks, most):
    found = []
    for _, data, offsets in texts.slices(column, most):
        words, at = texts.word_hashes(data, offsets, breaks)
        found += [words[at[i]:at[i + 1]].tolist() for i in range(len(offsets) - 1)]
    return found


@settings(deadline=None)  # the first call also loads libraries
@given(st.lists(st.text("aAbZ09 \t\n.-é漢\x00", max_size=12) | st.none(), max_size=8), st.sampled_from([1, 10, 10_000]))
def test_words_are_those_of_the_patterns(values, most):
    for breaks, pattern in ((texts.BLANKS, r"[^\x20\x09-\x0D]+"), (texts.PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), v or "") for v in values]
        words = [re.findall(pattern, v) for v in lowered]
        names = {w: hashes(pa.array([w]), breaks, 100)[0][0] for v in words for w in v}
        assert len(set(names.values())) == len(names)
        assert hashes(pa.array(values, pa.string()), breaks, most) == [[names[w] for w in v] for v in words]


def test_shingles_of_few_words():
    words = np.arange(1, 4, dtype=np.uint64)
    assert len(texts.shingles(words, 3)) == len(texts.shingles(words, 5)) == 1
    assert len(texts.shingles(words, 2)) == 2
    assert not len(texts.shingles(words[:0], 2))


def test_a_long_text_hashes_like_its_words_in_little_memory():
    words = [f"Wort{i % 977}é" for i in range(1_500_000)] + ["x" * 3_000_000, "end"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    tracemalloc.start()
    found, at = texts.word_hashes(data, np.array([0, len(data)]), texts.BLANKS)
    assert tracemalloc.get_traced_memory()[1] < 15 * len(data)
    tracemalloc.stop()
    some = np.frombuffer(" ".join(words[:977]).encode(), np.uint8)
    expected = texts.word_hashes(some, np.array([0, len(some)]), texts.BLANKS)[0]
    assert at.tolist() == [0, len(words)] and (found[:-2] == np.resize(expected, len(words) - 2)).all()
