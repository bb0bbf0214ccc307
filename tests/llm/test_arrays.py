import pyarrow as pa
import pytest

from tillwatch.llm.arrays import split_words, to_lists


@pytest.mark.parametrize("last", [" \n\t", "one two ", "one\u3000"])
def test_split_words_ignores_bytes_past_end_of_slice(last):
    texts = ["first text ", "", last]
    for trailing_byte in range(256):
        # Place a synthetic byte in the buffer just past the end of the sliced texts.
        backing_array = pa.array(
            [*map(str.encode, texts), bytes([trailing_byte, 0, 0, 0])]
        )
        words = split_words(backing_array.view(pa.string()).slice(0, len(texts)))
        actual = to_lists(words.offsets, words.vocabulary.take(words.codes))
        assert actual.to_pylist() == [text.split() for text in texts]
