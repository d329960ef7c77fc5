"""Document jobs against plain single-text versions, on made-up odd texts."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import exact_dedup, language_id, packing, personal_data, piece_encoding, quality

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, score double, ids string, kept string"

# Made up for the tests: odd texts, none of them real data.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "The  quick\n brown fox's 12 jumps!", "é̂ ﬁ ß 漢字 😀 \x00\x1c\x85\xa0 x",
    "</s> <s> <0x41> <|endoftext|>x", "▁▁ ▁a", "the " * 9000, "a" * 5000, "!" * 300, "İstanbul ΣΑΣ", "�",
    "same text", "same\ttext", "same text", "samé text",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None, 1.0, "x", None) for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, "same text ", None, None, None, None), (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows + rows[14:15], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@needs_tokenizers
def test_pieces_equal_the_library(odd_docs, no_docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = piece_encoding.encode_pieces(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    texts = {i: text or "" for i, text in enumerate(ODD_TEXTS)} | {None: "no id"}
    for row in found:
        options = [texts[row.doc_id]] + ["same text "] * (row.doc_id == 3)
        ids = [library.encode(text, add_eos=True) for text in options]
        assert row.ids in ids and row.decoded == library.decode(row.ids)
    assert piece_encoding.encode_pieces(no_docs, model).count() == 0


@needs_tokenizers
def test_backtracking_equals_the_library_on_random_text():
    codec = piece_encoding.PieceCodec(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    draw = np.random.default_rng(3)
    letters = list("aeiou tthningersß\n  é▁1.,</s>漢")
    for _ in range(1500):
        text = "".join(draw.choice(letters, draw.integers(0, 40)))
        ids = codec.model.encode(text, add_eos=True)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids)) == codec.model.decode(ids)


def test_bytes_that_are_no_text_decode_to_replacements():
    assert piece_encoding.decode_bytes(b"a\xff\xe6\xbcb") == "a���b"


def check_packing(rows, texts, tokenizer, capacity):
    """Every document's ids are whole, and every sequence is gapless."""
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        documents.setdefault(row.doc_id, []).append(row)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted(documents[doc_id], key=lambda row: row.piece)
        assert len(pieces) == -(-len(ids) // capacity)
        for i, row in enumerate(pieces):
            own = ids[i * capacity:(i + 1) * capacity]
            assert (row.piece, row.start, row.length) == (i, i * capacity, len(own))
            assert row.ids_crc32 == zlib.crc32(own.tobytes())
    return len(sequences)


@needs_tokenizers
def test_packing_keeps_every_token(odd_docs, no_docs, spark):
    name = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(name)
    rows = packing.pack_documents(odd_docs.where("doc_id not in (3, 14)"), name, capacity=64).collect()
    texts = {i: text for i, text in enumerate(ODD_TEXTS) if i not in (3, 14)}
    used = check_packing(rows, texts, tokenizer, 64)
    assert used <= -(-sum(row.length for row in rows) // 64) + 1
    assert packing.pack_documents(no_docs, name).count() == 0
    ids = packing.tokenize_pieces(odd_docs.where("doc_id = 4"), name, with_ids=True).first().ids
    assert ids == tokenizer.encode("a", add_special_tokens=False).ids + [1]


@needs_tokenizers
def test_token_ids_stay_out_of_python_while_pieces_are_placed(odd_docs):
    packed = packing.pack_documents(odd_docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), with_ids=True)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    to_python = [line for line in plan.splitlines() if "InArrow" in line or "InPandas" in line]
    assert "ids" in packed.columns and not to_python


def fewest_bins(lengths, capacity):
    """Optimal number of bins by trying every placement."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i] and rooms[j] not in rooms[:j]:
                place(i + 1, rooms[:j] + [rooms[j] - lengths[i]] + rooms[j + 1:])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_are_optimal_on_small_cases():
    draw = np.random.default_rng(5)
    for _ in range(60):
        lengths = sorted(draw.integers(1, 30, draw.integers(1, 10)).tolist(), reverse=True)
        counts = np.bincount(lengths, minlength=31)
        steps = packing.plan_sequences(counts, 30)
        placed = sorted((x for own, times in steps for x in own * times), reverse=True)
        assert placed == lengths and all(sum(own) <= 30 for own, _ in steps)
        assert sum(times for _, times in steps) == fewest_bins(lengths, 30)


def test_plans_look_beyond_full_sequences():
    counts = np.bincount([5, 4, 3, 3, 3, 3, 3, 3, 2, 1], minlength=11)
    assert sum(times for _, times in packing.plan_sequences(counts, 10)) == 3


def test_copies_are_grouped_by_text_without_white_space(odd_docs, no_docs):
    rows = exact_dedup.find_copies(odd_docs).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row.text_sha256, []).append(row)
    assert len(rows) == odd_docs.count()
    assert all(sum(row.kept for row in group) == 1 and group[0].group_size == len(group) for group in groups.values())
    same = groups[hashlib.sha256(b"sametext").hexdigest()]
    # The longest original stays, though its id is not the smallest of all.
    assert {row.keep_id for row in same} == {3} and len(same) == 5
    empty = groups[hashlib.sha256(b"").hexdigest()]
    assert {row.doc_id for row in empty} == {0, 1, 2, 3} and {row.keep_id for row in empty} == {3}
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(no_docs).count() == 0 and exact_dedup.drop_copies(no_docs).count() == 0


# Made up for the tests: none of these belongs to anyone.
PRIVATE_TEXTS = [
    "mail a.b@mail4.example.com_c@d.ef or x@y@z.com, @q.com, a@b", "1.2.3.4.5.6.7.8 999.1.1.1 0255.0.0.1 1.2.3",
    "4464 7617 0369 0345 and 4464761703690345 4464761703690346 12", "+1 (788) 555-2942 +1 ( +12345678901234567 +1-2",
    "IBAN GB82 WEST 1234 5698 7654 32, GB82 WEST 1234 5698 7654 33", "his ssn is 219-09-9999; part 219-09-9998",
    "9" * 20000, "a" * 20000 + "@", "漢字 é@x.com é a@x.com", "@" * 5000, "+1" + "(" * 5000,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Base kinds by their patterns as stated, without any shortcut."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])]
            if (kind == "email" or kind == "phone" and 8 <= len(digits) <= 15
                    or kind == "ip" and all(int(part) < 256 for part in match[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0):
                yield kind, *match.span()


def test_spans_equal_the_plain_patterns():
    draw = np.random.default_rng(7)
    random = ["".join(draw.choice(list("ab1234@@..-+ ()_é"), 60)) for _ in range(3000)]
    short = [text for text in PRIVATE_TEXTS if len(text) < 5000]
    for text in short + random:
        found = [own[:3] for own in personal_data.find_spans(text) if own.kind in personal_data.BASE_KINDS]
        assert found == list(plain_spans(text))


def test_personal_data_rows_and_redaction(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate([*PRIVATE_TEXTS])],
                                 "doc_id long, text string, n_chars long")
    found = by_id(personal_data.find_personal_data(docs))
    assert [span.kind for span in found[4].spans] == ["iban"]
    assert [(span.kind, span.score > 0.5) for span in found[5].spans] == [("ssn", True), ("ssn", True)]
    redacted = by_id(personal_data.redact_documents(docs, length_col="n_chars"))
    assert redacted[5].text == "his ssn is [SSN]; part [SSN]" and redacted[5].n_chars == 28
    assert redacted[3].text.startswith("[PHONE]") and redacted[6].text == PRIVATE_TEXTS[6]
    assert by_id(personal_data.redact_documents(odd_docs))[0].text is None
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_languages_of_held_out_sentences(spark, odd_docs, no_docs):
    words = {"en": "the and of that with from this", "fr": "le les des que dans où être", "de": "der und nicht für über"}
    draw = np.random.default_rng(11)
    rows = [(i, " ".join(draw.choice(words[lang].split(), 12)), lang)
            for i, lang in enumerate(draw.choice(list(words), 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 300"))
    found = by_id(language_id.identify_languages(docs.where("doc_id >= 300"), model))
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows[300:])
    odd = by_id(language_id.identify_languages(odd_docs, model))
    assert [odd[i].lang_pred for i in (0, 1, 2, 11)] == ["und"] * 4 and odd[0].score == 0
    assert odd[4].lang_pred != "und"
    assert language_id.identify_languages(no_docs, model).count() == 0
    unlearnt = language_id.train_language_model(no_docs)
    assert by_id(language_id.identify_languages(odd_docs, unlearnt))[4].lang_pred == "und"


def test_quality_of_held_out_texts(spark, odd_docs, no_docs):
    draw = np.random.default_rng(13)
    words = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(3000)]
    rows, labels = [], []
    for i in range(400):
        good = i % 3 > 0
        own = draw.choice(words, 40)
        rows.append((i, " ".join(own) if good else " | ".join(own)))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(None, 1), (900, None), (1, 1)], "doc_id long, quality int")
    weights = quality.train_quality_model(docs, labels.where("doc_id < 300"))
    found = by_id(quality.score_quality(docs.where("doc_id >= 300"), weights))
    assert sum((row.score >= 0.3) == (i % 3 > 0) for i, row in found.items()) >= 95
    assert quality.keep_good(docs, weights).count() < 300
    assert all(0 <= row.score <= 1 for row in quality.score_quality(odd_docs, weights).collect())
    assert quality.keep_good(no_docs, weights).count() == 0
    assert (quality.train_quality_model(no_docs, labels) == 0).all()


@pytest.mark.parametrize("text,found", [
    # Made-up accounts and numbers that pass their checks.
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("AB12 IBAN GB82 WEST 1234 5698 7654 32 EUR", ["GB82 WEST 1234 5698 7654 32"]),
    ("DE89370400440532013000", ["DE89370400440532013000"]),
    ("DE88 3704 0044 0532 0130 00 BIC", []),
    ("219-09-9999 is my social security number", ["219-09-9999"]),
    ("my social security number: 219-09-9999", ["219-09-9999"]),
    ("part 219-09-9999 of the list", []),
])
def test_accounts_and_context(text, found):
    assert [text[span.start:span.end] for span in personal_data.find_spans(text)] == found
