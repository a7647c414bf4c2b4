"""Token files, token counts and SentencePiece ids against their libraries."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from netreach.llm import sentencepieces, token_counts, token_files


@pytest.fixture(scope="module")
def words_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return sentencepieces.Pieces(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


@pytest.fixture(scope="module", params=["unigram", "bpe"])
def small_model(request, texts, tmp_path_factory):
    """A small model trained on the texts, with pieces that are always taken whole."""
    prefix = str(tmp_path_factory.mktemp("model") / request.param)
    SentencePieceTrainer.train(
        sentence_iterator=iter(line for text in texts if text for line in text.splitlines()[:50]), model_prefix=prefix,
        model_type=request.param, vocab_size=1200, byte_fallback=True, normalization_rule_name="identity",
        remove_extra_whitespaces=False, user_defined_symbols=["aab", "aa", "the"] if request.param == "bpe" else [],
        minloglevel=2)
    return f"{prefix}.model"


@pytest.fixture(scope="module")
def more_texts(texts):
    rng = random.Random(3)
    alphabet = "aaabcdeéÉßİΣσς'’`´~<|>19²½ \t\n\x1ć　 漢🙂._-/"
    return texts + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(1500)]


def test_token_counts_are_the_librarys(words_file, more_texts):
    library = Tokenizer.from_file(words_file)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in more_texts]
    assert token_counts.Counter(words_file).count(more_texts) == expected
    assert token_counts.Counter(words_file, most=50).count(more_texts[:50]) == expected[:50]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_librarys_ids(tokenizer_dir, more_texts, name):
    path = os.path.join(tokenizer_dir, name)
    library, encoder = Tokenizer.from_file(path), token_files.Encoder(path)
    for text in more_texts:
        ids = np.frombuffer(b"".join(encoder.encode(text)), "<u2").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("most", [600_000, 100])
def test_texts_encoded_together_have_the_librarys_ids(tokenizer_dir, more_texts, name, most):
    path = os.path.join(tokenizer_dir, name)
    library, encoder = Tokenizer.from_file(path), token_files.Encoder(path, most=most)
    punctuation = ["İ. it'. 3.5%, (a). AB. Ab, ab!? a&&& ß! AB'S", "<|ENDOFTEXT|> <|EndOfText|>. x.<|endoftext|>,", "ǅ. K, ﬁ."]
    some = [*more_texts[-60:], *punctuation]
    for _ in range(2):
        for text, ids in zip(some, encoder.encode_all(some)):
            assert np.frombuffer(ids, "<u2").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


# Text, and those of its pieces that aren't letters alone.
RULED_TEXT, RULED = "Words, words. WORDS Été ÉTÉ... 5 a-b words", [",", ".", "...", "5", "a-b"]


def test_letters_are_counted_without_the_tokenizers_rules(words_file, monkeypatch):
    counter, ruled = token_counts.Counter(words_file), []
    parts = counter.parts
    monkeypatch.setattr(counter, "parts", lambda text: ruled.extend(text.split()) or parts(text))
    expected = Tokenizer.from_file(words_file).encode(RULED_TEXT, add_special_tokens=False).ids
    assert counter.count([RULED_TEXT]) == [len(expected)]
    assert sorted(set(ruled) - {counter.MARK}) == RULED


def test_letters_are_encoded_without_the_tokenizers_rules(words_file, monkeypatch):
    encoder, ruled = token_files.Encoder(words_file), []
    ids, learn_words = encoder._ids, encoder._learn_words
    monkeypatch.setattr(encoder, "_ids", lambda piece: ruled.append(piece) or ids(piece))
    monkeypatch.setattr(encoder, "_learn_words", lambda new: ruled.extend(new) or learn_words(new))
    coded, = encoder.encode_all([RULED_TEXT])
    expected = Tokenizer.from_file(words_file).encode(RULED_TEXT, add_special_tokens=False).ids
    assert np.frombuffer(coded, "<u2").tolist() == expected and sorted(ruled) == RULED


def test_elias_fano_gives_back_every_value():
    rng = np.random.default_rng(4)
    for values in ([], [0], [7], [0] * 600, [2**40], np.sort(rng.integers(0, 10**6, 5000)),
                   np.sort(np.r_[rng.integers(0, 50, 900), 2**33 + rng.integers(0, 9, 900)]), np.arange(3000)):
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values, np.uint64)).to_bytes())
        assert coded.values().tolist() == list(values)
        assert [coded[i] for i in range(len(values))] == list(values)


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(5).integers(1, 2000, 100_000))
    assert len(token_files.EliasFano.of(ends).to_bytes()) < 100_000 * 14 / 8


def test_documents_read_back_from_files(docs_of, words_file, texts, monkeypatch):
    library = Tokenizer.from_file(words_file)
    rows = [(i * 37 % 1009 - 20, t, "s") for i, t in enumerate(texts)] + [(5000, "twice", "s")] * 2 + [(None, "no id", "s")] * 2
    files = token_files.write_tokens(docs_of(rows).repartition(5), words_file, 2)
    read = token_files.read_tokens(files, lambda ids: {"ids": ids.tolist()}, "ids array<int>").collect()
    read.sort(key=lambda r: r.start)
    assert [r.doc_id for r in read] == sorted((i for i, _, _ in rows if i is not None)) + [None] * 2
    text_of = {i: t for i, t, _ in rows}
    start = 0
    for r in read:
        assert r.ids == library.encode(text_of[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += len(r.ids)
    one = token_files.TokenFile(files.orderBy("start").first().path)
    for i, (_, begin, ids) in enumerate(one.documents()):
        assert one.span(i) == (begin, begin + len(ids)) and one.ids(*one.span(i)).tolist() == ids.tolist()
    assert token_files.read_tokens(token_files.write_tokens(docs_of([]), words_file, 2), lambda ids: {"n": 1}, "n int").count() == 0


def best_score(pieces, marked):
    """The score of the best cut by a search over the whole text."""
    best = [0.0] + [-np.inf] * len(marked)
    for end in range(1, len(marked) + 1):
        for start in range(max(0, end - pieces.reach), end):
            if found := pieces.scores.get(marked[start:end]):
                best[end] = max(best[end], best[start] + found[0])
        if marked[end - 1] not in pieces.scores:
            best[end] = max(best[end], best[end - 1] + pieces.unknown_score)
    return best[-1]


def test_streaming_search_finds_the_best_cut(pieces, more_texts):
    by_id = {i: (piece, score) for piece, (score, i) in pieces.scores.items()}
    for text in more_texts:
        marked = (text or "").replace(" ", "▁")[:3000]
        score, at = 0.0, 0
        ids = pieces.search(marked)
        spelled = {i for i in pieces.bytes.values()}
        while ids:
            if ids[0] in spelled:
                ids = ids[len(marked[at].encode()):]
                score, at = score + pieces.unknown_score, at + 1
            else:
                piece, value = by_id[ids.pop(0)]
                assert marked.startswith(piece, at)
                score, at = score + value, at + len(piece)
        assert at == len(marked) and score == pytest.approx(best_score(pieces, marked))


def test_ids_decode_to_the_exact_text(pieces, more_texts):
    for text in more_texts:
        assert pieces.decode(pieces.encode(text)) == (text or "")
        # Words one by one give the same ids as the whole text at once.
        if text and "▁" not in text and len(text) < 3000:
            assert pieces.encode(text).tolist() == pieces.merge("▁" + text.replace(" ", "▁"))


def assert_ids_are_the_librarys(model, texts):
    library, pieces = SentencePieceProcessor(model_file=model), sentencepieces.Pieces(model)
    for text in texts:
        # A character that looks like the mark for spaces is kept apart from them here.
        if "▁" not in (text or ""):
            assert pieces.encode(text).tolist() == library.encode(text or ""), text
            assert pieces.decode(pieces.encode(text)) == (text or "")


def test_piece_ids_are_the_librarys(tokenizer_dir, more_texts):
    assert_ids_are_the_librarys(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), more_texts)


def test_piece_ids_of_small_models_are_the_librarys(small_model, more_texts):
    assert_ids_are_the_librarys(small_model, more_texts)


def test_columns(docs_of, tokenizer_dir, words_file):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    docs = docs_of(["Hello  there", None, ""])
    coded = docs.select("text", sentencepieces.encode(F.col("text"), model).alias("ids"))
    assert [(r.text or "") == r.back for r in coded.select("text", sentencepieces.decode(F.col("ids"), model).alias("back"))
            .collect()] == [True] * 3
    assert docs.select(sentencepieces.decode(F.lit(None).cast("array<int>"), model).alias("back")).first().back is None
    assert [r.n for r in docs.select(token_counts.token_count(F.col("text"), words_file).alias("n")).collect()] == [2, 0, 0]
