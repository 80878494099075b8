import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, pre_tokenizers

from caremart.llm import token_counts
from tests.llm.tables import ODD_TEXTS, by_id, documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
DRAW = random.Random(3)
TEXTS = ["".join(DRAW.choices(" \nabcdetherin日é▁", k=15)) for _ in range(800)] + ODD_TEXTS


@needs_model
def test_counts_equal_the_tokenizer(spark):
    reference = SentencePieceProcessor(model_file=MODEL)
    texts = [*TEXTS, "The committee's unanimous recommendation,  internationally acknowledged.", " a", "a ", "a  ", "  ", "▁"]
    rows = by_id(token_counts.count_tokens(documents(spark, texts), MODEL, count_col="n_words"))
    for number, text in enumerate(texts):
        assert rows[number].n_words == len(reference.encode(text or "")), text


@needs_model
def test_unigram_counts_equal_the_best_path():
    with open(MODEL, "rb") as file:
        pieces = token_counts.read_pieces(file.read())
    reference = Tokenizer(models.Unigram(pieces, 0, True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = token_counts.UnigramCounter(pieces)
    for text in TEXTS:
        assert counter.count(text or "") == len(reference.encode(text or "", add_special_tokens=False).ids), text


@needs_model
def test_merged_counts_equal_the_tokenizer_on_runs_of_few_characters():
    reference = SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        counter = token_counts.make_counter(file.read())
    for characters in ("a ", "abe ", "0=-_/*", "\t \n"):  # these meet many pieces that overlap
        for _ in range(1000):
            text = "".join(DRAW.choices(characters, k=30))
            assert counter.count(text) == len(reference.encode(text)), text


def test_merges_go_by_score_and_not_by_length():
    counter = token_counts.MergeCounter({"▁": -9.0, "a": -9.0, "b": -9.0, "c": -9.0, "bc": -1.0, "ab": -2.0, "▁ab": -3.0})
    assert counter.count("ab") == 1
    assert counter.count("abc") == 3  # "bc" is joined first, which leaves "▁" and "a"
    assert counter.count("abé") == 3  # a character without a piece counts as its bytes


@needs_model
def test_models_with_other_rules_are_refused():
    with open(MODEL, "rb") as file:
        model = ModelProto.FromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="texts as they are"):
        token_counts.make_counter(model.SerializeToString())


@needs_model
def test_an_empty_table_has_no_counts(spark):
    assert token_counts.count_tokens(documents(spark, []), MODEL).collect() == []


def test_ties_take_the_longest_last_piece():
    counter = token_counts.UnigramCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("▁a", -1.0), ("ab", -2.0), ("bc", -2.0)])
    # "▁a" + "b" and "▁" + "ab" both score -2 and -3; three pieces lose to two.
    assert counter.count("ab") == 2
    assert counter.count("abc") == 2
