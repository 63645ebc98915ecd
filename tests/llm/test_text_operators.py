"""Training-data operators against brute force, exact round trips and hand-worked cases.

All texts, credentials and personal data here are made up for the tests.
"""

import base64
import bz2
import gzip
import lzma
import os
import re
import sys
import unicodedata
import zlib
from collections import Counter
from itertools import combinations
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftkit.llm import near_duplicates as near_duplicates_module
from driftkit.llm import surrogates
from driftkit.llm.classifiers import training_sample
from driftkit.llm.fingerprints import fingerprint_documents
from driftkit.llm.language_id import fit_languages
from driftkit.llm.near_duplicates import near_duplicates
from driftkit.llm.piece_encoding import Encoder, encode_documents
from driftkit.llm.secret_scan import find_secrets, mask
from driftkit.llm.source_mix import plan_mix, repeat_texts, word_count
from driftkit.llm.surrogates import replace_personal_data
from driftkit.llm.toxicity import fit_toxicity
from driftkit.llm.url_filters import judge_urls
from driftkit.llm.vector_search import nearest_vectors

ODD_TEXTS = [None, "", " \t", "one", "one two three", "x" * 300_000, "word " * 40_000]


def some_texts(n=60, seed=1):
    """Random word sequences, with edited and exact copies, and odd texts."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(n)]
    for i in range(0, n, 3):
        edited = texts[i].split()
        edited[int(rng.integers(80))] = "edited"
        texts += [" ".join(edited), texts[i]]
    return texts + ODD_TEXTS


def table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))


def components_by_brute_force(texts):
    """Shingle set and component of every text."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    component = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((component[i], component[j]))
            component = [a if c == b else c for c in component]
    return sets, component


def test_near_duplicates_match_brute_force(spark):
    texts = some_texts()
    sets, component = components_by_brute_force(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_texts_of_common_clauses_take_few_rounds(spark, monkeypatch):
    """Where all shingles are common, each comparison with one member finds a few links more, for very many rounds."""
    rng = np.random.default_rng(2)
    clauses = [" ".join(f"c{i}w{j}" for j in range(30)) for i in range(20)]
    chosen = [sorted(rng.choice(20, 8, replace=False)) for _ in range(250)]
    texts = [" ".join(clauses[i] for i in c) for some in chosen for c in (some, np.delete(some, rng.integers(8)))]
    rounds = []
    found = near_duplicates_module.connected_components
    monkeypatch.setattr(near_duplicates_module, "connected_components", lambda links: rounds.append(1) or found(links))
    got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    assert got == dict(enumerate(components_by_brute_force(texts)[1])) and len(set(got.values())) < len(texts)
    assert len(rounds) <= 4


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(table(spark, ["x"]).filter("false")).count() == 0


def test_fingerprints_estimate_generalised_jaccard(spark):
    texts = some_texts()
    rows = fingerprint_documents(table(spark, texts)).collect()
    plain = [t or "" for t in texts]
    count = lambda t: Counter(re.findall(r"[^\x20\x09-\x0D]+", t))
    errors = []
    for r in rows:
        text, other = plain[r.doc_id], plain[r.doc_id - 1]
        third = len(text) // 3
        a, b = count(text), count(text[: len(text) - third] + other[:third])
        errors.append(r.near_edited - (sum((a & b).values()) / sum((a | b).values()) if a | b else 1))
        assert r.n_chars == len(text)
    assert len(rows) == len(texts) and abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1
    by_text = {}
    for r in rows:
        assert by_text.setdefault(plain[r.doc_id], r.fingerprint) == r.fingerprint


def test_encoding_equals_the_library_and_decodes(spark):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    texts = ["  two  blanks ", "Hello world\n\t漢字 🙂 naïve", "a" * 70, "thinging thing things", "\n one.\nTwo\n\n  three \n", "", None]
    encoder = Encoder(model)
    for text in texts[:-1]:
        ids, _ = encoder.encode([text])
        assert ids.tolist() == library.encode(text) and encoder.vocabulary.decode(ids.tolist()) == text
    rows = encode_documents(table(spark, texts + ODD_TEXTS), model).collect()
    assert len(rows) == len(texts + ODD_TEXTS) and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)


def test_encoding_new_words_takes_few_steps():
    """Python's steps for each character of made-up words, which are mostly new."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = Encoder(file.read())
    rng = np.random.default_rng(5)
    text = " ".join("".join(w) for w in rng.choice(["th", "in", "er", "on", "at", "ing", "ed", "ly"], (10_000, 5)))
    steps = 0

    def count(frame, event, _):
        nonlocal steps
        frame.f_trace_opcodes, frame.f_trace_lines = True, False
        steps += event == "opcode"
        return count

    before = sys.gettrace()
    sys.settrace(count)
    try:
        ids, _ = encoder.encode([text])
    finally:
        sys.settrace(before)
    assert encoder.vocabulary.decode(ids.tolist()) == text
    assert steps < 70 * len(text)


def test_a_source_without_weight_gives_nothing(spark):
    documents = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(20)], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    taken = plan_mix(documents, weights, repeats=1.5, max_repeats=2.0).take(documents).collect()
    assert {(r.source, r.taken) for r in taken} == {("a", 20), ("b", 0)}


def test_samples_hold_the_first_rows_of_each_label(spark):
    rows = spark.range(5000).withColumn("label", F.when(F.col("id") % 50 == 0, 1).otherwise(0))
    drawn = rows.withColumn("draw", F.xxhash64("id", F.lit(3))).collect()
    want = {r.id for label in (0, 1) for r in sorted((r for r in drawn if r.label == label), key=lambda r: r.draw)[:90]}
    assert {r.id for r in training_sample(rows, "id", "label", 90, 3).collect()} == want


def test_mix_meets_capped_targets_and_repeats(spark):
    texts = some_texts()
    sources = [None if i % 11 == 0 else "small" if i % 11 == 1 else f"s{i % 3}" for i in range(len(texts))]
    documents = table(spark, texts, source=sources).withColumn("size", word_count(F.col("text")))
    weights = spark.createDataFrame([("small", 9.0), ("s0", 1.0), ("s1", 1.0), ("s2", 2.0), (None, 1.0)], "source string, weight double")
    first = plan_mix(documents, weights).take(documents).collect()
    assert sorted(first, key=str) == sorted(plan_mix(documents, weights).take(documents).collect(), key=str)
    taken = Counter()
    for r in first:
        assert 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 1 for r in first)
    assert abs(sum({r.source: r.target for r in first}.values()) - 1.5 * sum(r["size"] for r in first)) < 1e-3
    mixed = repeat_texts(plan_mix(documents, weights).take(documents))
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_urls_get_the_longest_rule(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/x/", "block"), ("com", "/q", "block")]
    urls = [
        "http://A.org/x/yz?q", "https://c.a.org/x/1", "http://b.a.org/x/2", "http://z.org/#f", "http://z.org", "x://n.com/q/1",
        "http://xa.org/x/1", "no scheme", None, "http://", "http://a.org/x/1#://b",
    ]
    found = judge_urls(
        spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    )
    for r in found.collect():
        fits = [(h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
        assert (r.rule, r.verdict) == (rule, verdict), r
    assert found.count() == len(urls)


def test_secrets_below_layers():
    secret = 'password = "abcdefghijkl12"'
    packed = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode()
    text = f"see {quote(secret, safe='')} and {packed} end"
    start = text.index(packed)
    finds = find_secrets(text)
    assert ("assign", start, start + len(packed)) in [f[:3] for f in finds]
    assert any(f[0] == "assign" and f[1] == 4 and f[3] == 1 for f in finds)
    assert "abcdefghijkl12" not in mask(text) and packed not in mask(text)
    assert [f[:3] for f in find_secrets("x AKIA" + "Q" * 14 + " token: short")] == [("access", 2, 20)]
    assert find_secrets(None) == find_secrets("") == [] and mask("clean text") == "clean text"


def test_each_copy_of_an_encoded_secret_is_found():
    secret = "password = abcdefghijkl12"
    for encoded in (base64.b64encode(secret.encode()).decode(), base64.b64encode(gzip.compress(secret.encode())).decode()):
        text = f"one {encoded} two {encoded} three"
        assert [f[1] for f in find_secrets(text)] == [4, text.rindex(encoded)]
        assert mask(text) == "one [SECRET] two [SECRET] three"


@pytest.mark.parametrize("other", ["\u00a0", "\ufeff", "\f", "\u3000", "\u200d", "\x00"])
def test_encoded_secrets_beside_any_character_are_found(other):
    secret = f"caf\u00e9{other} password = abcdefghijkl12"
    for data in (secret.encode(), secret.encode("utf-16-le")[:9] + secret.encode(), gzip.compress(secret.encode())):
        assert mask(f"see {base64.b64encode(data).decode()} end") == "see [SECRET] end"
    assert "%6Cmn" not in mask("%E9 password%3Dabcdefghijk%6Cmn")
    assert mask("%E9%70assword=abcdefghijklmn") == "%E9[SECRET]"


@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress, bz2.compress, lzma.compress])
def test_secrets_in_wrapped_and_glued_base64_are_found(pack):
    filler = " ".join(str(i * i) for i in range(90))
    for n in range(6):
        data = pack(f"{filler[: 40 + n]} password = abcdefghijkl12 {filler}".encode())
        encoded = base64.b64encode(data).decode()
        for glue in ("config/", "a-", "key_", "xyz+"):
            assert mask(f"see {glue}{encoded} end") == "see [SECRET] end"
        for width, ends in ((64, "\n"), (76, "\r\n"), (76, "\n    ")):
            lines = [encoded[i : i + width] for i in range(0, len(encoded), width)]
            masked = mask(f"see: {ends.join(lines)} end")
            assert masked.startswith("see: [SECRET]" if pack is not bytes else "see: ") and masked.endswith(" end")
            left = re.sub(r"\s", "", masked.removeprefix("see: ").removesuffix(" end")).split("[SECRET]")
            assert len(left) == 2 and b"abcdefghijkl12" not in base64.b64decode(left[0] + "=" * (-len(left[0]) % 4))
    first = base64.b64encode(pack(b"password = abcdefghijkl12")).decode()
    assert mask(f"see {first[:9]}\n{first[9:]} end") == "see [SECRET] end"


def test_surrogates_keep_identity_and_layout(spark):
    texts = ["Ann: ann.b@mail.org, +1 (017) 555-7713.", "again ANN.B@MAIL.ORG and 4111 1111 1111 1111", "Frau Li Bo met Mr. Bo Li", "clean", "", None]
    rows = {r.doc_id: r for r in replace_personal_data(table(spark, texts), "key").collect()}
    mails = [re.search(r"\S+@[\w.]+\w", rows[i].text).group().lower() for i in (0, 1)]
    assert mails[0] == mails[1] != "ann.b@mail.org" and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", rows[0].text)
    assert re.search(r"\d{4} \d{4} \d{4} \d{4}$", rows[1].text) and "4111 1111" not in rows[1].text
    assert re.fullmatch(r"Frau \w+ \w+ met Mr\. \w+ \w+", rows[2].text) and "Li" not in rows[2].text.split()
    assert [rows[i].text for i in (3, 4, 5)] == ["clean", "", None] and [rows[i].n_replaced for i in range(6)] == [2, 2, 2, 0, 0, 0]


@pytest.mark.parametrize(
    "forms",
    [
        ["(555) 123-4567", "555-123-4567", "555.123.4567", "555 123 4567"],
        ["+1 (555) 123-4567", "+1-555-123-4567", "+1555 123 4567"],
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
        ["Mr. Smith", "Mr Smith", "Mister Smith"],
        ["Frau Eva Smith", "Mrs. Eva Smith"],
    ],
)
def test_every_written_form_of_a_value_gets_one_surrogate(spark, forms):
    rows = sorted(replace_personal_data(table(spark, forms), "key").collect())
    bare = lambda t: re.sub(r"^\S+ ", "", t) if t[0].isalpha() else re.sub(r"[^+\d]", "", t)
    assert len({bare(r.text) for r in rows}) == 1 and bare(rows[0].text) != bare(forms[0])
    layout = lambda t: t.split()[0] if t[0].isalpha() else re.sub(r"\d", "0", t)
    assert [layout(r.text) for r in rows] == [layout(f) for f in forms]


def test_common_forms_of_numbers_and_addresses_are_replaced(spark):
    forms = [
        "10.0.0.12", "+14155550123", "+49 151 12345678", "+33 6 12 34 56 78", "+44 (0)20 7946 0958", "+4930123456", "+1 (415) 555-0123",
        "+49 30 123 456 78", "+352 27 12 34", "4111 1111 1111 1111",
    ]
    texts = [f"{before}{form}{after}" for form in forms for before, after in (("from ", "."), ("", ", or"), ("(", ")"))]
    rows = sorted(replace_personal_data(table(spark, [*texts, "version 1.2.3.4.5 of 2024"]), "key").collect())
    for text, row in zip(texts, rows):
        assert row.n_replaced == 1 and row.text != text
        if "10.0" not in text:
            assert re.sub(r"\d", "0", row.text) == re.sub(r"\d", "0", text)
            assert row.text.split()[-1] != text.split()[-1] or text.endswith(" or")
    assert (rows[-1].text, rows[-1].n_replaced) == ("version 1.2.3.4.5 of 2024", 0)


def test_names_keep_surname_gender_script_and_capitals(spark):
    texts = [
        "Mr. John Smith", "Mrs. Smith", "Frau Eva SMITH", "Herr John Stone", "Κύριος Νίκος Παππάς", "Mr. Παππάς", "Господин Иван Петров",
        "Mr. Արամ Պետրոսյան",
    ]
    words = [r.text.split() for r in sorted(replace_personal_data(table(spark, texts), "key").collect())]
    assert words[0][2] == words[1][1] == words[2][2].capitalize() != "Smith" and words[2][2].isupper()
    assert words[0][1] == words[3][1] != "John" and words[0][2] != words[3][2]
    assert words[4][2] == words[5][1]
    assert [w[0] for w in words] == [t.split()[0] for t in texts]
    for text, new in zip(texts, words):
        for old, made in zip(text.split()[1:], new[1:]):
            assert old.lower() != made.lower() and {unicodedata.name(c).split()[0] for c in old + made} == {unicodedata.name(old[0]).split()[0]}


def test_more_surnames_than_first_draws(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_SYLLABLES", {script: (words[0],) * 15 + (words[1],) for script, words in surrogates._SYLLABLES.items()})
    names = [f"Mr. X{a}{b}" for a in "abcdefghij" for b in "abcdefgh"]
    made = {r.text for r in replace_personal_data(table(spark, names), "key").collect()}
    assert len(made) == 80 and not made & set(names)


def test_control_characters_and_very_long_addresses(spark):
    long = "a@b" + ".c" * 50_000
    texts = ["\x00\x01\x00 ann@mail.org \x00\x01 said\x00\x02", f"to {long} now", "\x00\x02 clean \x00\x01", "pay DE89 3704 0044 0532 0130 00 soon"]
    rows = sorted(replace_personal_data(table(spark, texts), "key").collect())
    assert re.fullmatch("\x00\x01\x00 [^ ]+@[^ ]+ \x00\x01 said\x00\x02", rows[0].text) and "ann@mail" not in rows[0].text
    assert rows[1].text.startswith("to ") and rows[1].text.endswith(" now") and len(rows[1].text) < 100
    assert rows[2].text == texts[2]
    assert re.fullmatch(r"pay DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d soon", rows[3].text) and rows[3].text != texts[3]
    assert [r.n_replaced for r in rows] == [1, 1, 0, 1]


def test_surrogates_of_all_layouts_are_distinct(spark):
    numbers = [f"{i:03d}{d}555{d}{i % 7:03d}" for i in range(10, 99) for d in "-. "]
    made = [r.text for r in sorted(replace_personal_data(table(spark, numbers), "key").collect())]
    digits = lambda values: [re.sub(r"\D", "", v) for v in values]
    assert len(set(digits(made))) == 89 and not set(digits(made)) & set(digits(numbers))


def test_vectors_found_reach_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[100:1100] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    hits = total = 0
    for query, group in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        hits += len(set(best) & set(group.vec_id))
        total += 10
        assert np.allclose(group.sort_values("rank").score, distance[group.sort_values("rank").vec_id])
    assert total == 600 and hits / total >= 0.9


@pytest.mark.parametrize("kind", ["toxicity", "language"])
def test_classifiers_on_held_out_texts(spark, kind):
    rng = np.random.default_rng(4)
    words = {"a": ["the", "thing", "ough", "with"], "b": ["der", "schon", "ung", "nicht"]}
    marks = [str(rng.choice(["a", "b"])) for _ in range(400)]
    documents = table(spark, [" ".join(rng.choice(words[m], 12)) for m in marks] + ["", None], lang=[*marks, "a", None])
    train = documents.filter("doc_id % 4 <> 0")
    if kind == "language":
        found = documents.select("doc_id", "lang", fit_languages(train).identify(F.col("text")).alias("f")).select("doc_id", "lang", "f.lang")
        rows = [(r[0], r[1], r[2]) for r in found.collect()]
        assert {r[2] for r in rows if r[0] >= 400} == {"und"}
    else:
        labels = train.selectExpr("doc_id", "int(lang = 'b') AS toxic")
        score = fit_toxicity(documents, labels).score(F.col("text"))
        rows = [(r[0], r[1], "b" if r[2] >= 0.5 else "a") for r in documents.select("doc_id", "lang", score).collect()]
    held = [r for r in rows if r[0] < 400 and r[0] % 4 == 0]
    assert np.mean([r[1] == r[2] for r in held]) > 0.95
