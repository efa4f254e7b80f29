import pytest
from gatehouse.llm.tokens import read_vocabulary, token_ids
from tests.llm.support import TOKENIZER_DIR
from tokenizers import Tokenizer


@pytest.mark.parametrize("text", [
    " " * 1_000_000, " " * 2_000_000 + "word", "a" + " " * 5_000_000 + "b", "\n" * 1_000_001 + "x",
    "one" + "\n \t　" * 300_000 + "<|endoftext|>" + "\n" * 20_001 + "<|endoftext|>\xa0" * 2,
    "\x1c" * 20_000 + " x", "", " ", "two  words "], ids=len)
def test_ids_are_those_of_the_published_tokenizer(text):
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    assert token_ids(text, read_vocabulary(TOKENIZER_DIR)).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
