"""The document operators against plain implementations, over generated tables and over small rows with odd values."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from logstats.llm import benchmark_overlap, language, licenses, near_duplicates, packing, personal_data, quality, queries, token_counts
from logstats.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score string, id string"

#: Texts made up for the tests, with numbers and addresses that belong to nobody.
ODD = [
    None, "", " ", "\n\n", "a", "é", "one two three four", "x" * 50_000, "a b " * 20_000, "word " * 3000, "mail me at a@b.c_d@e.f.g now",
    "ip 1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.02.3.255", "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (202) 555-0100. or +12",
    "😀 +1 (202) 555-0100 😀 x@example.com", "x@example.com", "The MIT License, the mit  LICENSE\nand Apache\tLicense", "SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause",
    "<|endoftext|> a  b\tc \n d", "1.1.1." * 3000, "a.b.c@d.e " * 700,
]


def odd_docs(spark):
    rows = [(i, t, None, None, "s", "x") for i, t in enumerate(ODD)] + [(3, ODD[3], None, None, "s", "x"), (None, "text without an id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, data_dir(folder), "documents").select("doc_id", "text").collect()}


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    return rows, found


def spans_of(text):
    """Identifiers by the plain patterns."""
    found = []
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    for kind, pattern, valid in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ):
        found += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identifiers_match_the_plain_patterns(spark, folder):
    texts = documents(spark, folder)
    rows, _ = by_id(queries.document_personal_data(spark, data_dir(folder)))
    assert len(rows) == len(texts)
    for r in rows:
        want = spans_of(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in want) for kind in ("email", "ip", "card", "phone")]
        assert r.spans.startswith(joined)


def test_odd_texts_have_the_same_identifiers_and_are_masked(spark):
    docs = odd_docs(spark)
    for r in personal_data.find_personal_data(docs).where("doc_id is not null").collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] == spans_of(ODD[r.doc_id] or "")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] is None and texts[14] == "😀 [PHONE] 😀 [EMAIL]" and texts[7] == ODD[7]


def test_words_that_stand_by_one_identifier_only_are_masked_too(spark):
    # Made up: one caretaker whose nickname always stands by their address.
    rows = [(i, f"text {i} ask zorbax at zx@example.com today") for i in range(5)] + [(10 + i, f"we ask at the desk today number {i}") for i in range(60)]
    found = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[0] == "[TERM] 0 ask [TERM] at [EMAIL] today" and texts[12] == rows[7][1]


def masked_texts(spark, texts):
    found = personal_data.mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    return [r.text for r in found.orderBy("doc_id").collect()]


def test_words_are_masked_wherever_they_stand_in_a_text_with_the_identifier(spark):
    # Made up: a nickname far from its owner's address, first in the text, in quotes and by another address.
    far = "we ask at the desk today " * 10
    texts = [f"Zorbax {far}zx@example.com {far}'zorbax' {far}desk@example.com" for far in (far, far + "we ", far + "ask ")] + [f"{far}{i}" for i in range(60)]
    found = masked_texts(spark, texts)
    assert found[0] == f"[TERM] {far}[EMAIL] {far}'[TERM]' {far}[EMAIL]" and found[3:] == texts[3:]


def test_words_by_identifiers_that_occur_once_are_masked(spark):
    # Made up: a caretaker with a new address in every text, and a visitor who is named once, which is no evidence.
    texts = [f"we ask zorbax at zx{i}@example.com today" for i in range(5)] + ["today we ask quillby at the desk +1 (202) 555-0100"]
    texts += [f"we ask at the desk today {i}" for i in range(60)]
    found = masked_texts(spark, texts)
    assert found[:6] == ["we ask [TERM] at [EMAIL] today"] * 5 + ["today we ask quillby at the desk [PHONE]"] and found[6:] == texts[6:]


def plain_disclosing(texts, threshold=0.8, min_texts=3, z=1.28):
    """The disclosing words of each text, by counting directly."""
    texts = sorted(set(texts))
    words = [set(re.findall(r"[^\W\d_]+", re.sub(personal_data.PATTERNS["email"].replace(r"\G|", ""), " ", t).lower())) for t in texts]
    held = [{(k, t[a:b]) for k, a, b in spans_of(t)} for t in texts]
    holders = {h: {i for i, own in enumerate(held) if h in own} for own in held for h in own}
    for kind in {k for k, _ in holders}:
        holders[kind, None] = set().union(*(at for (k, v), at in list(holders.items()) if k == kind and v and len(at) < min_texts))
    found = defaultdict(set)
    for at in holders.values():
        for word in set().union(*(words[i] for i in at)) if len(at) > 1 else ():
            n, both = sum(word in own for own in words), sum(word in words[i] for i in at)
            p = both / n
            least = (p + z * z / 2 / n - z * (p * (1 - p) / n + z * z / 4 / n / n) ** 0.5) / (1 + z * z / n)
            if both > 1 and 1 + np.log(least) / np.log(max(len(texts), len(at) + 1) / len(at)) >= threshold:
                for i in at:
                    found[texts[i]] |= {word} & words[i]
    return found


def test_disclosing_words_match_a_plain_count(spark):
    # Made up at random: names that mostly stand by one of a few addresses or numbers.
    rng = np.random.default_rng(8)
    texts = []
    for i in range(400):
        words = [f"w{chr(97 + int(c))}" for c in rng.integers(0, 20, 12)]
        if rng.random() < 0.3:
            k = int(rng.integers(0, 12))
            words += [f"name{chr(97 + k)}", f"box{k % 5}@example.com" if k < 8 else f"+1 202 555 {1000 + i}"]
        elif rng.random() < 0.1:
            words.append(f"name{chr(97 + int(rng.integers(0, 12)))}")
        texts.append(" ".join(words))
    texts += texts[:50]
    want = plain_disclosing(texts)
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sum(map(len, want.values())) > 50
    for r in found:
        assert {texts[r.doc_id][s.start : s.end].lower() for s in r.spans if s.kind == "term"} == want[texts[r.doc_id]]


def test_few_words_are_masked(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents")
    found = personal_data.find_personal_data(docs).where(F.size("spans") > 0).join(docs, "doc_id")
    terms = F.size(F.filter("spans", lambda s: s.kind == "term"))
    share = found.agg(F.sum(terms) / F.sum(F.size(F.split("text", r"\s+")))).first()[0]
    print(f"share of words masked in texts with identifiers: {share:.4f}")
    assert share < 0.02


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a@example.com", "x", "y", "z")], "doc_id bigint, text string, _spans string, _id string, _key string")
    assert tuple(personal_data.mask_personal_data(docs).first()) == (1, "[EMAIL]", "x", "y", "z")


def test_copies_of_a_text_do_not_hide_its_words(spark):
    # Made up: a nickname in three texts, each of them copied a hundred times.
    texts = [f"we ask zorbax at zx@example.com today {i % 3}" for i in range(300)] + [f"we ask at the desk today {i}" for i in range(300)]
    found = masked_texts(spark, texts)
    assert found[0] == "we ask [TERM] at [EMAIL] today 0" and found[300:] == texts[300:]


def test_tokens_are_counted_as_the_unigram_tokenizer_does(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = [("<unk>", 0.0), *pieces.items(), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = [t for t in documents(spark, "sf0.001").values() if len(t) < 3000] + [t for t in ODD if t and len(t) < 3000 and "  " not in t and t[0] != " "]
    counter = token_counts.UnigramCounter(pieces)
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in tokenizer.encode_batch(texts)]
    whole = token_counts.UnigramCounter(pieces | {"a▁b": -5.0})
    assert whole.count("a b") == 2 and counter.count(None) == counter.count("") == 0


def test_counts_are_close_to_those_of_the_model_itself(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.UnigramCounter(token_counts.load_pieces(path))
    assert counter.count("understanding the international organization") == 4
    own, counted = defaultdict(int), defaultdict(int)
    for r in read_table(spark, data_dir("sf0.01"), "documents").select("lang", "text").where("text is not null").collect():
        own[r.lang] += len(model.encode(r.text))
        counted[r.lang] += counter.count(r.text)
    print("tokens against the model's own, by language:", {k: round(counted[k] / own[k], 3) for k in own})
    assert all(abs(counted[k] / own[k] - 1) < 0.04 for k in own)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_best_segmentation_is_found(byte_fallback):
    pieces = {"▁": -2.0, "a": -1.0, "ab": -1.5, "b": -1.0, "▁a": -2.0, "ba": -2.5, "abba": -3.0}
    counter = token_counts.UnigramCounter(pieces, byte_fallback)
    assert counter.count("abba") == 2
    assert counter.count("éé") == 1 + (4 if byte_fallback else 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_packing_round_trip(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir(folder), "documents") if folder != "odd" else odd_docs(spark).where("doc_id is not null")
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").distinct().collect()]
    want = {i: [*e.ids, 1] for (i, _), e in zip(texts, tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False))}
    rows = packing.pack(docs.distinct()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == want.keys()
    for doc_id, ids in want.items():
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert np.frombuffer(b"".join(bytes(r.tokens) for r in own), "<u4").tolist() == ids and all(r.doc_tokens == len(ids) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) <= 2048
    if folder == "sf0.01":
        assert sum(map(len, want.values())) / (2048 * len(sequences)) > 0.99


def test_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [f"a{' ' * 1_000_000}b", "\n" * 1_000_000 + "<|endoftext|>"]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        assert np.frombuffer(b"".join(bytes(r.tokens) for r in rows if r.doc_id == i), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(50):
        cuts = np.cumsum(rng.integers(1, 5, 9)).tolist()
        costs = rng.integers(0, 4, 9).tolist()
        cost = lambda chosen: sum(6 - (b - a) + costs[cuts.index(b)] for a, b in zip([0, *chosen], chosen))
        valid = lambda chosen: all(b - a <= 6 for a, b in zip([0, *chosen], chosen))
        best = min(cost([*c, cuts[-1]]) for n in range(9) for c in combinations(cuts[:-1], n) if valid([*c, cuts[-1]]))
        found = packing.plan_cuts(cuts, costs, 6, final=True)
        assert valid(found) and found[-1] == cuts[-1] and cost(found) == best


def test_quality_on_documents_kept_back(spark):
    folder = data_dir("sf0.1")
    rows, found = by_id(queries.document_quality(spark, folder))
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_quality_with_few_or_odd_labels(spark):
    docs = odd_docs(spark)
    for labels in ([], [(6, 1)], [(6, 1), (8, 0), (6, 1), (None, 1), (10, None), (11, 7)]):
        table = spark.createDataFrame(labels, "doc_id bigint, quality int")
        rows = quality.rate_quality(docs, table, table["quality"]).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_language_on_documents_kept_back(spark):
    folder = data_dir("sf0.1")
    rows = queries.document_languages(spark, folder).collect()
    lang = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows if r.held_out]) > 0.97
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and r.accepted]) > 0.98


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(0, None, "en"), (1, "12 .", "en"), (2, "the cat and the dog", "en"), (3, "der Hund und die Katze", "de")], "doc_id bigint, text string, lang string")
    rows, found = by_id(language.identify_languages(docs, language.train_language_model(docs)))
    assert [found[i].lang_pred for i in (0, 1)] == ["und", "und"] and found[2].lang_pred in ("en", "de")
    empty = language.train_language_model(docs.where("false"))
    assert language.identify_languages(docs, empty).count() == 4


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(texts):
    """Groups by comparing every two documents that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    where, parent = defaultdict(list), {i: i for i in texts}
    for i, s in sets.items():
        for x in s:
            where[x].append(i)

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in {p for ids in where.values() for p in combinations(sorted(ids), 2)}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and find(a) != find(b):
            parent[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_match_all_pairs(spark, folder):
    texts = documents(spark, folder)
    rows, found = by_id(queries.document_near_duplicates(spark, data_dir(folder)))
    want = components(texts)
    assert len(rows) == len(texts)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def near_copies():
    """700 edited copies of one text and 50 other texts, made up at random."""
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    edited = lambda n: " ".join(f"n{rng.integers(1 << 40)}" if i in set(rng.integers(0, 300, n).tolist()) else w for i, w in enumerate(words))
    return {i: edited(int(rng.integers(0, 12))) for i in range(700)} | {700 + i: " ".join(f"u{rng.integers(1 << 40)}" for _ in range(40)) for i in range(50)}


def test_large_groups_of_near_copies_are_linked(spark):
    texts = near_copies()
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: c for i, (_, c) in components(texts).items()}


def test_nodes_far_beyond_the_limit_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "UNIT", 64)
    texts = near_copies()
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    want = {i: c for i, (_, c) in components(texts).items()}
    assert np.mean([r.component_id == want[r.doc_id] for r in rows]) > 0.99


def boilerplate(pairs: int, shared: int = 60):
    """Texts that share words, by default half of theirs, with all others, and the rest with one other text (made up at random)."""
    rng = np.random.default_rng(3)
    common = " ".join(f"c{i}" for i in range(shared))
    texts = {}
    for i in range(pairs):
        own = [f"o{rng.integers(1 << 40)}" for _ in range(60)]
        texts[2 * i] = f"{common} {' '.join(own)}"
        texts[2 * i + 1] = f"{common} {' '.join(own[:57])} e{i} f{i} g{i}"
    return texts


def test_pairs_are_found_in_nodes_of_texts_that_are_much_alike(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "UNIT", 32)
    texts = boilerplate(150, shared=260)  # no two pairs are linked, though they share two thirds of their shingles
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i // 2 * 2 for i in texts}


def test_the_pipeline_keeps_one_text_of_each_pair_in_such_nodes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "UNIT", 4)
    texts = boilerplate(60, shared=260)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == set(range(0, 120, 2))


def test_pairs_are_found_behind_a_passage_that_all_texts_share(spark):
    texts = boilerplate(1500)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert np.mean([r.component_id == r.doc_id // 2 * 2 for r in rows]) > 0.99


def test_links_in_large_nodes_do_not_depend_on_units(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "UNIT", 8)
    units = near_duplicates._units
    monkeypatch.setattr(near_duplicates, "_units", lambda *args: units(args[0].limit(0)))  # no two sets meet while the trees branch
    texts = boilerplate(40, shared=260)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i // 2 * 2 for i in texts}


def test_large_groups_meet_the_texts_around_them(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "UNIT", 16)
    # Made up at random: edited copies of two texts that have half of their words in common; many are near the threshold.
    rng = np.random.default_rng(6)
    words = [[f"w{i}" for i in range(100)] + [f"{k}{i}" for i in range(100)] for k in "ab"]
    texts = {}
    for i in range(400):
        edits = set(rng.integers(0, 200, int(rng.integers(0, 14))).tolist())
        texts[i] = " ".join(f"n{rng.integers(1 << 40)}" if j in edits else w for j, w in enumerate(words[i % 2]))
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: c for i, (_, c) in components(texts).items()}


def test_units_grow_in_proportion_to_a_group(spark):
    # Sketches made up at random: sets that agree in nine of ten hashes.
    def units(n):
        rng = np.random.default_rng(n)
        base = rng.integers(0, 256, (near_duplicates.HASHES, 8), np.uint8)
        sketches = [np.where(rng.random((near_duplicates.HASHES, 1)) < 0.05, rng.integers(0, 256, base.shape, np.uint8), base).tobytes() for _ in range(n)]
        sets = spark.createDataFrame([(i.to_bytes(4), s) for i, s in enumerate(sketches)], "set_id binary, sketch binary")
        found = near_duplicates._units(sets).groupBy("unit").count().toPandas()["count"]
        assert found.max() < 1.3 * near_duplicates.UNIT
        return found.sum()

    assert units(6000) < 2.4 * units(3000) < 2.4 * 3000 * 2 * near_duplicates.TREES


def test_sets_that_agree_in_every_other_hash_share_no_first_node(spark):
    # Sketches made up at random.
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 256, (50, near_duplicates.HASHES, 8), np.uint8)
    hashes[:, ::2] = hashes[0, ::2]
    sets = spark.createDataFrame([(i.to_bytes(4), h.tobytes()) for i, h in enumerate(hashes)], "set_id binary, sketch binary")
    assert near_duplicates._first_nodes(sets).count() == 0


def test_near_duplicates_of_odd_texts(spark):
    docs = odd_docs(spark)
    rows, found = by_id(near_duplicates.near_duplicates(docs))
    assert len(rows) == docs.count() and found[0].n_shingles == found[1].n_shingles == found[2].n_shingles == 0
    assert found[6].n_shingles == 1 and found[6].kept
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0
    assert near_duplicates.keep_one_of_each_group(docs).columns == docs.columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_licence_names_match_a_plain_search(spark, folder):
    texts = documents(spark, folder)
    rows, _ = by_id(queries.document_licences(spark, data_dir(folder)))
    assert len(rows) == len(texts)
    for r in rows:
        words = WORD.findall(texts[r.doc_id].translate(LOWER))
        places = sorted((i, label) for phrase, label in licenses.NAMES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


def test_licence_places_and_tags(spark):
    scan = licenses.LicenceScanner().scan
    assert scan(ODD[16])[:5] == (9, 3, 1, 7, ["apache", "mit"])
    assert scan(ODD[17])[5] == ["apache-2.0", "bsd-3-clause", "mit"]
    assert scan(None) == (0, 0, None, None, [], [], [], 0.0)


def test_long_licence_expressions_keep_their_labels():
    # Made-up names: 128 choices, and a line of over 1,000 characters.
    scan = licenses.LicenceScanner().scan
    for expression in (" AND ".join(f"(a{i} OR b{i})" for i in range(7)), " OR ".join(f"licence-{i}" for i in range(200))):
        names = set(re.findall(r"[a-z0-9-]+", expression))
        assert scan(f"SPDX-License-Identifier: {expression}\nnext line")[5:7] == (sorted(names), [expression])


@pytest.mark.parametrize("text, choices", [
    ("MIT", [["mit"]]), ("MIT or Apache-2.0 and BSD", [["mit"], ["apache-2.0", "bsd"]]), ("(MIT or X) and Y", [["mit", "y"], ["x", "y"]]),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR MIT", [["gpl-2.0 with classpath-exception-2.0"], ["mit"]]),
    ("", None), ("MIT or", None), ("(MIT", None), ("MIT)", None), ("A B", None), ("()", None), ("(A or B) with C", None),
])
def test_licence_expressions(text, choices):
    assert licenses.expression_names(text) == (None if choices is None else set().union(*choices))


@pytest.mark.parametrize("text, labels", [
    ("licensed under CC BY-NC 4.0", ["cc-by-nc"]), ("licensed under CC BY 4.0", ["cc-by"]), ("SPDX-License-Identifier: MIT. See LICENSE", ["mit"]),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0), see the file", ["apache-2.0", "mit"]), ("SPDX-License-Identifier: )", []),
    ("Licensed under the Apache License. Licensed under CC BY", ["apache", "cc-by"]),
])
def test_labels_name_what_the_text_says(text, labels):
    assert licenses.LicenceScanner().scan(text)[5] == labels


def overlaps(text, items):
    """Words hit and items found, by trying every window at every place."""
    words, hit, found = WORD.findall(text.translate(LOWER)), set(), set()
    at = defaultdict(list)
    for i in range(len(words)):
        at[words[i]].append(i)
    for item, text in items:
        own = WORD.findall((text or "").translate(LOWER))
        n = min(10, len(own))
        for s in range(len(own) - n + 1) if own else ():
            for i in at[own[s]]:
                if words[i : i + n] == own[s : s + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), ",".join(sorted(found))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_windows_match_a_plain_search(spark, folder):
    texts = documents(spark, folder)
    items = [tuple(r) for r in read_table(spark, data_dir(folder), "benchmark").select("item_id", "text").collect()]
    rows, _ = by_id(queries.benchmark_contamination(spark, data_dir(folder)))
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        words, hit, found = overlaps(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.items_sha256) == (words, hit, hashlib.sha256(found.encode()).hexdigest())
        assert r.n_items == len(found.split(",")) * bool(found) and r.contaminated == (hit > 0)


def test_short_and_repeated_items_in_odd_texts(spark):
    items = [(1, "two three"), (2, "word " * 30), (3, None), (4, "..."), (5, "a"), (5, "é"), (5, "a"), (6, "a b " * 8)]
    docs = odd_docs(spark)
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for r in benchmark_overlap.find_overlaps(docs, table).where("doc_id is not null").collect():
        assert (r.n_words, r.n_hit, ",".join(r["items"])) == overlaps(ODD[r.doc_id] or "", items)
    assert benchmark_overlap.find_overlaps(docs, table.where("false")).where("n_hit = 0").count() == docs.count()
    assert benchmark_overlap.drop_contaminated(docs, table).columns == docs.columns


def test_long_runs_of_one_word_against_a_long_item(spark):
    # Made up: every place of the item fits nearly everywhere in the text.
    items = [(1, "word " * 300), (2, "tick tock " * 60), (3, "some other words than those before")]
    text = "start " + "word " * 12_000 + "tick tock " * 500 + "end"
    found = benchmark_overlap.find_overlaps(
        spark.createDataFrame([(1, text)], "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).first()
    assert (found.n_words, found.n_hit, ",".join(found["items"])) == overlaps(text, items) == (13_002, 13_000, "1,2")


def test_edited_items_are_near(spark):
    words = [f"rare{i}" for i in range(40)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, "x y z " + " ".join(edited)), (2, " ".join(reversed(words)))], "doc_id bigint, text string")
    rows, found = by_id(benchmark_overlap.find_overlaps(docs, spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string")))
    assert (found[1].n_hit, found[1].near_items, found[2].near_items) == (0, ["7"], [])


def test_empty_tables(spark):
    none = odd_docs(spark).where("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert token_counts.count_tokens(none).count() == packing.pack(none).count() == licenses.scan_licences(none).count() == 0
    assert quality.rate_quality(none, labels, labels["quality"]).count() == personal_data.find_personal_data(none).count() == 0
    assert token_counts.count_tokens(odd_docs(spark).withColumn("n_tokens", F.lit("clash"))).columns == ["doc_id", "n_chars", "n_tokens"]
