"""Tokenising, packing, repeated passages, languages, licenses and secrets."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paceline.llm import bpe, languages, licenses, packing, repeated_passages, secrets
from paceline.llm.shingles import word_hashes

SPACES = ["a  b\n\n c", "x\x1cy z", "  lead", "trail  ", "voilà là ", "<|endoftext|> hi<|endoftext|>there", "ΣΑΣ ΟΔΟΣ", "İK"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_encode_like_the_whole_text(name, documents):
    path = bpe.tokenizer_path(name)
    whole, own = Tokenizer.from_file(path), bpe.codec(path)
    texts = [r["text"] for r in documents.where("text is not null").limit(60).collect()] + SPACES
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        expected = whole.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert own.decode(ids) == whole.decode(expected, skip_special_tokens=False)


def test_encoded_documents_and_their_digests(odd_docs):
    path = bpe.tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    encoded = bpe.encode_documents(odd_docs, path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    digests = {r["doc_id"]: r for r in bpe.encoding_digests(encoded).collect()}
    assert encoded.count() == odd_docs.count() and digests[7]["n_tokens"] == 60_000
    assert digests[0]["n_tokens"] == digests[1]["n_tokens"] == 0
    for row in encoded.collect():
        expected = whole.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        decoded = whole.decode(expected, skip_special_tokens=False)
        assert row["ids"] == expected and row["decoded"] == decoded
        own = digests[row["doc_id"]]
        assert own["ids_sha256"] == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert own["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_keeps_every_id_once(spark, documents, odd_docs):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for docs in (documents.limit(300), odd_docs.dropDuplicates(["doc_id"]), odd_docs.limit(0)):
        docs = docs.select("doc_id", "text").cache()
        pieces = packing.pack_documents(docs.repartition(5), path, keep_ids=True).toPandas()
        texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
        assert set(pieces["doc_id"]) == set(texts)
        for doc, own in pieces.sort_values("start").groupby("doc_id"):
            assert [i for ids in own["ids"] for i in ids] == [*whole.encode(texts[doc], add_special_tokens=False).ids, 1]
            assert list(own["start"]) == [0, *own["length"].cumsum()[:-1]]
        for ids, crc in zip(pieces["ids"], pieces["ids_crc32"], strict=True):
            assert zlib.crc32(b"".join(int(i).to_bytes(4, "little") for i in ids)) == crc
        for _, own in pieces.sort_values("offset").groupby("sequence_id"):
            assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048


def test_passages_of_over_fifty_words_are_found_and_cut(spark, odd_docs):
    random.seed(5)
    words = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    rows = []
    for i in range(0, 400, 2):  # made-up pairs that share 55 words at different places
        shared = words(55)
        rows += [(i, " ".join(words(random.randrange(40)) + shared + words(9))), (i + 1, " ".join(words(random.randrange(40)) + shared))]
    rows += [(i, " ".join(words(80))) for i in range(1000, 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"] for r in repeated_passages.find_repeated_passages(docs).collect()}
    assert found <= set(range(1, 400, 2)) and len(found) >= 195
    kept = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for doc, text in rows:
        assert kept[doc] == text if doc not in found else len(kept[doc]) < len(text)
    odd = repeated_passages.remove_repeated_passages(odd_docs)
    assert odd.columns == odd_docs.columns and odd.count() == odd_docs.count()
    assert repeated_passages.remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_endless_white_space_is_packed_like_any_text(spark):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path("byte_bpe_50k.json")
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "a", "a"]
    pieces = packing.pack_documents(spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string"), path, keep_ids=True)
    library = Tokenizer.from_file(path)
    expected = [[*library.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    found = pieces.orderBy("doc_id", "doc_tokens", "start").collect()
    # The two equal rows are packed each, so their pieces stand side by side.
    assert [r["length"] for r in found if r["doc_id"] == 1] == [2, 2]
    for ids in expected[:2]:
        assert [i for r in found if r["doc_tokens"] == len(ids) for i in r["ids"]] == ids


def test_only_words_that_one_document_holds_in_a_row_are_repeats(spark):
    random.seed(6)
    # Made-up texts of few words: earlier texts hold all short runs, but none holds 25 words of another in a row.
    texts = [[random.choice("abcdef") for _ in range(100)] for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert repeated_passages.find_repeated_passages(docs).count() == 0
    # Whole chunks of a passage are found up to its last border, whatever the chunks' lengths.
    words = [f"w{random.randrange(5000)}" for _ in range(3000)]
    pairs = [(i, " ".join([f"x{i}"] * 5 + words + [f"y{i}"] * 5)) for i in range(2)]
    found = repeated_passages.find_repeated_passages(spark.createDataFrame(pairs, "doc_id long, text string")).collect()
    ends = repeated_passages.chunk_ends(word_hashes([pairs[1][1].encode()])).nonzero()[0] + 1
    shared = [e for e in ends.tolist() if 5 + repeated_passages.GEAR_WORDS <= e <= 3005]
    assert [(r["doc_id"], r["first_word"], r["n_words"], r["first_doc"]) for r in found] == [(1, shared[0], shared[-1] - shared[0], 0)]


def test_languages_on_held_out_documents(documents, odd_docs):
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = languages.fit_language_model(documents.where(~held_out))
    found = languages.identify_languages(documents.where(held_out), model).where("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    odd = languages.identify_languages(odd_docs, model)
    assert {r["lang_pred"] for r in odd.where("doc_id < 4").collect()} == {"und"} and odd.columns.count("lang_pred") == 1
    none = languages.fit_language_model(documents.limit(0))
    assert languages.identify_languages(odd_docs, none).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(f"the house with number {i}", "en") for i in range(3000)] + [(f"talo ja {i} koiraa", "fi") for i in range(3)]
    model = languages.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_size=50)
    assert model.languages == ["en", "fi"]
    found = languages.identify_languages(spark.createDataFrame([("talo ja koiraa",)], "text string"), model).first()
    assert found["lang_pred"] == "fi"


def test_mixed_text_gets_spans(spark):
    rows = [("the cat and the house with them", "en")] * 5 + [("der hund und das haus mit ihnen", "de")] * 5
    model = languages.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    text = "the house with the cat and them the house und das haus mit der hund und das haus mit ihnen und haus"
    found = languages.identify_languages(spark.createDataFrame([(text,)], "text string"), model, penalty=3.0).first()
    assert [s["lang"] for s in found["lang_spans"]] == ["en", "de"] and found["lang_pred"] == "de"


def test_license_places_equal_brute_force(spark, documents, odd_docs):
    texts = ["CC-BY, cc by!", "General public\nlicense. " * 30, "AllK rights reserved ALL rights reserved", "word " * 500 + "all rights reserved"]
    made_up = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd_docs.select("doc_id", "text").where("doc_id <> 3")).union(made_up)
    labels = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = []
    for doc, text in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, labels[p]) for p in labels for n in [p.split()] for i in range(len(words)) if words[i:i + len(n)] == n]
        starts = [i for i, _ in places]
        expected.append((doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = licenses.scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert licenses.scan_licenses(odd_docs.limit(0)).count() == 0


def test_notices_are_found_whole_words_only(spark):
    texts = ["x " * 30 + "Released under the MIT License.", "released under the other license", "Licensed under the Apache License, Version 2.0"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(found)] == ["mit", "", "apache-2.0"]


def test_secrets_are_found_and_masked(spark, odd_docs):
    random.seed(7)
    hexes = ["".join(random.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    # Made-up credentials beside made-up addresses and numbers.
    rows = [(i, f'so the token = "{h}" is it') for i, h in enumerate(hexes)]
    rows += [(100 + i, f"write to someone.{i}@mail{i}.example.com or call {10**15 + i * 7919}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["secret"] for r in secrets.scan_secrets(docs).collect()} == set(hexes)
    masked = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert masked[0] == 'so the token = "[secret]" is it' and masked[100] == rows[60][1]
    # Made-up credentials in addresses, and short ones; the rest of each text is none.
    given = [("see db://root:pa55word@db.example.com/root now", "pa55word"), ("db://root:root@db.example.com root", "root"),
             ("get https://example.com/v1?page=2&api_key=k3yk3yk3yk3yk3yk3y1&x=1", "k3yk3yk3yk3yk3yk3y1"),
             ("then password=hunter2. Then hunter2 or hunter22", "hunter2"), ('{"password": "Tr0ub4dor!"}', "Tr0ub4dor!"), ("pwd = s3same ok", "s3same")]
    none = ["the secret: always be kind", "compass: N45 and https://example.com:8080/a1", "token = next_token(x1)"]
    more = docs.union(spark.createDataFrame([(200 + i, t) for i, t in enumerate([*(t for t, _ in given), *none])], docs.schema))
    found = {(r["doc_id"], r["secret"]) for r in secrets.scan_secrets(more).collect() if r["doc_id"] >= 200}
    assert found == {(200 + i, s) for i, (_, s) in enumerate(given)}
    masked = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(more).collect()}
    assert masked[201] == "db://root:[secret]@db.example.com root" and masked[203] == "then password=[secret]. Then [secret] or hunter22"
    odd = secrets.redact_secrets(odd_docs)
    assert odd.columns == odd_docs.columns and sorted(map(str, odd.collect())) == sorted(map(str, odd_docs.collect()))
    assert secrets.scan_secrets(odd_docs.limit(0)).count() == 0
