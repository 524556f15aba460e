"""Token ids against the tokenizers library, and the order of token files."""

import os
import random

import pytest
from tokenizers import Tokenizer

from convfunnel.llm.token_files import with_corpus_starts
from convfunnel.llm.tokens import TextEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_with_few_words_kept(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, encoder = Tokenizer.from_file(path), TextEncoder(path, kept=50)
    random.seed(5)
    parts = [*"aàbcÉzİŸ  \n\t'.,<|>09ß中é😀", "'s", " don't ", "<|endoftext|>", "<|ENDOFTEXT|>", " The"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randrange(14)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_files_count_by_number(spark):
    # made-up names: as text, the second file would come first
    rows = [("x/part-99999-a.txt", 1, 0, 5), ("x/part-99999-a.txt", 2, 5, 2), ("x/part-100000-a.txt", 3, 0, 4)]
    documents = spark.createDataFrame(rows, "file string, doc_id long, start long, n_tokens long")
    assert {(r.doc_id, r.start) for r in with_corpus_starts(documents).collect()} == {(1, 0), (2, 5), (3, 7)}
