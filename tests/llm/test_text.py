"""Text operators against brute-force versions, on small made-up texts and made-up credentials."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm import bpe, language_id, packing, pii, pretokens, secret_scan, simhash, token_store

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "a", "<|endoftext|>x", "é漢 ½Ⅷ ि \x1c'll  \n\n x", "word " * 30_000, "x" * 20_000, "1 " * 9_000]
SIGNS = ["a", "B", " ", "é", "1", "½", "Ⅷ", "_", "'s", "\t", "　", "ि", "漢", "%", "tr", "'ell", "Σ", "\xa0", "\n", "="]


def _random_texts(n, length, seed=1, signs=SIGNS):
    rng = random.Random(seed)
    return ["".join(rng.choice(signs) for _ in range(length)) for _ in range(n)]


def _docs(spark, texts):
    """With a repeated row, and a further column named like one that the operators add."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, score string")


def _plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ODD[:7] + _random_texts(200, 40):
        assert simhash.fingerprint(text) == _plain_simhash(text)


@pytest.mark.parametrize("crowd", [0, 16])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_near_links_join_what_brute_force_joins(spark, crowd, bits):
    from tripwise.operators.components import connected_components

    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values)[:30]:
        for _ in range(8):
            value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "node bigint, fingerprint bigint"), bits, crowd)
    pairs = {(r["a"], r["b"]) for r in links.collect()}
    assert all((values[a] ^ values[b]).bit_count() <= bits for a, b in pairs)
    group = list(range(len(values)))
    for a, x in enumerate(values):
        for b, y in enumerate(values[:a]):
            if (x ^ y).bit_count() <= bits and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == group


def test_near_duplicates_of_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = simhash.near_duplicates(_docs(spark, [None, "", text, "other words here", text.upper(), text])).collect()
    assert Counter(r["component_id"] for r in rows) == {0: 2, 2: 4, 3: 1}
    assert simhash.near_duplicates(_docs(spark, [""]).where("false")).count() == 0


def test_secrets():
    key, random_key = "AKIA" + "Q7" * 8, "kJ8dQz3LpX0vBn5TyR2w"  # made up for this test
    text = f'é password = "abc123xyz" {key} {"0a1b" * 6} token: short {random_key} id 123e4567-e89b-12d3-a456-426614174000'
    found = [(text[a:b], kind) for a, b, kind in secret_scan.find_secrets(text)]
    assert found == [('password = "abc123xyz', "assign"), (key, "access"), ("0a1b" * 6, "hex"), (random_key, "entropy")]
    assert secret_scan.redact(text).count("[SECRET]") == 4
    assert secret_scan.redact(None) is None and secret_scan.redact("plain text") == "plain text"
    assert all(secret_scan.find_secrets(t) == [] for t in ODD)


def test_random_keys_of_one_case_and_beside_harmless_parts():
    mixed, lower, upper = "kJ8dQz3LpX0vBn5TyR2w", "q7zk2m9xw4tb8vn3hc6ry5jd", "MZ4WC3TPN7RGK2LHOY6XEUJ5"  # made up for this test
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    for key in (mixed, lower, upper):
        for text in ("{}", f"{uuid}/{{}}", f"{{}}={uuid}", "sample/{}", "xxxxxxxx={}"):
            assert key not in secret_scan.redact(text.format(key)) and "[SECRET]" in secret_scan.redact(text.format(key))
    for text in (uuid, "kJ8dQz3LpX0EXAMPLE5TyR2w", "your_password_of_2024_here", "internationalization2"):
        assert secret_scan.find_secrets(text) == []


def test_random_keys_are_masked_whole():
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"  # keys of these are made up for this test
    kinds = [(letters + "0123456789", 40), ("0123456789ABCDEF", 32), (letters, 32), (letters[26:] + "234567", 32)]
    for signs, length in kinds:
        found = 0
        for key in _random_texts(2_000, length, signs=signs):
            left = secret_scan.redact(f"the key {key}, then text").replace("the key ", "").replace(", then text", "")
            assert left in ("[SECRET]", key)
            found += left != key
        assert found > (1_750 if signs == letters else 1_900)  # joined words look like some keys of letters alone
    for text in ("getUserByIdAndNameOrEmailAddress", "InternationalizationManagerFactoryBean", "HTTPServerXMLParserJSONWriter"):
        assert secret_scan.find_secrets(text) == []


def test_base_spans_equal_the_plain_patterns():
    patterns = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                "access": ("(AKIA)[A-Z0-9]+", 20), "hex": ("([0-9a-f])[0-9a-f]*", 24)}
    signs = ["token", "API_KEY", "apikey", "Secret", "=", ":", " ", "'", '"', "AKIA", "QX7" * 5, "ab12" * 5, "0f", "z", "\n", "é", "_."]
    for text in _random_texts(5_000, 12, signs=signs):
        want = []
        for kind, (pattern, least) in patterns.items():
            for m in re.finditer(pattern, text, re.ASCII):
                size = len(m.group(2)) if kind == "assign" else m.end() - m.start()
                want += [(*m.span(), kind)] * (size >= least)
        base = [s for s in secret_scan.find_secrets(text) if s[2] != "entropy"]
        assert base == sorted(want, key=lambda s: (s[0], secret_scan.KINDS.index(s[2])))


def test_entropy_windows_equal_direct_counts():
    signs = ["abcdefABCDEFxyzXYZ0123456789", "abcdefghijklmnopqrstuvwxyz234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]
    for token in [t for some in signs for t in _random_texts(200, 45, signs=some)]:
        inside = set()
        for i in range(len(token) - 19):
            part = token[i:i + 20]
            entropy = -sum(n / 20 * np.log2(n / 20) for n in Counter(part).values())
            classes = [any(map(f, part)) for f in (str.isdigit, str.islower, str.isupper)]
            if re.fullmatch("[0-9a-fA-F]+", part) and classes[0] and (classes[1] or classes[2]):
                limit = secret_scan.LIMITS["hex"]
            elif all(classes):
                limit = secret_scan.LIMITS["mixed"]
            elif part.isalpha() and min(sum(map(str.islower, part)), sum(map(str.isupper, part)), len(
                    re.findall("(?=[a-z][A-Z]|[A-Z][a-z])", part))) >= secret_scan.CASE:
                limit = secret_scan.LIMITS["letters"]
            else:
                limit = secret_scan.LIMITS["lower" if classes[1] else "upper"] if classes[0] and any(classes[1:]) else 9
            assert abs(entropy - limit) > 1e-9
            if entropy >= limit:
                inside.update(range(i, i + 20))
        assert {i for a, b in secret_scan.random_spans(token) for i in range(a, b)} == inside


def test_language_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    rows = language_id.identify(docs.where("doc_id % 2 = 1 AND lang IS NOT NULL"), model).collect()
    assert np.mean([r["detected"]["lang"] == r["lang"] for r in rows]) > 0.95
    assert language_id.classify(model, [None, "", "12 %% 3"]) == [("und", 0.0)] * 3
    nothing = language_id.fit(docs.where("false"))
    assert language_id.classify(nothing, ["some text"]) == [("und", 0.0)]


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_languages_equal_a_plain_naive_bayes(spark, monkeypatch, chunk):
    monkeypatch.setattr(language_id, "CHUNK", chunk)
    words = {"aa": ["ab", "ba", "É"], "bb": ["ba", "bb", "ß"]}  # made-up languages
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words[lang], k=rng.randrange(1, 9))) for lang in ["aa"] * 30 + ["bb"] * 9]
    docs = spark.createDataFrame([(i, t, "aa" if i < 30 else "bb") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string")
    model = language_id.fit(docs)

    def grams(text):
        text = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
        found = [text[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
        hashed = []
        for gram in found:
            value = 0
            for c in gram:
                value = (value * 2654435761 + ord(c) * 2246822519 + 3266489917) % (1 << 32)
            hashed += [value >> 16] * bool(gram.strip())
        return hashed

    counts = {lang: Counter(g for i, t in enumerate(texts) if (i < 30) == (lang == "aa") for g in grams(t)) for lang in words}
    ask = [t for t in texts + ["ba", "b" * 50, "ab ba " * 40 + "bb " * 41, "ba ba\n12 É", "É"] if t.strip()]
    for text, (lang, score) in zip(ask, language_id.classify(model, ask)):
        total = {k: np.log({"aa": 30, "bb": 9}[k] / 39) + sum(
            np.log((c[g] + 0.5) / (c.total() + 0.5 * 65536)) for g in grams(text)) for k, c in counts.items()}
        assert total[lang] >= max(total.values()) - 1e-3 and 0.5 <= score <= 1
    assert language_id.identify(docs.withColumn("detected", F.lit(1)), model).where("detected.lang IS NULL").count() == 0


@pytest.mark.parametrize("chunk", [50, 1 << 16])
def test_encoding_equals_the_library_and_decodes_to_the_text(monkeypatch, chunk):
    monkeypatch.setattr(bpe, "CHUNK", chunk)
    coder, library = bpe.load(BYTE_BPE), Tokenizer.from_file(BYTE_BPE)
    runs = ["ab" * 900 + "!!!'" * 300 + "'ll", " " * 2_000 + "x", "漢字" * 700, "=-" * 800, "thenationaltion" * 150]
    for text in runs + _random_texts(300, 60) + ([] if chunk < 100 else ODD):
        parts = list(coder.encode(text))
        ids = [i for part in parts for i in part]
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert "".join(coder.decode(parts)) == (text or "")
    broken = [[i] for i in library.encode("漢", add_special_tokens=False).ids[:1]]
    assert "".join(coder.decode(broken)) == library.decode(broken[0], skip_special_tokens=False)


def test_words_split_alike_in_both_patterns():
    for text in _random_texts(500, 40, signs=[s for s in SIGNS if pretokens.is_latin(s)]):
        assert pretokens.LATIN.findall(text) == pretokens.ANY.findall(text)


def _best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        open_ = [(r, i) for i, r in enumerate(rooms) if r >= length]
        if open_:
            rooms[min(open_)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_packing_uses_as_many_sequences_as_plain_best_fit(spark):
    rng = random.Random(2)
    for capacity in (7, 64):
        for _ in range(100):
            lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 60))]
            plan = packing.plan_packing(Counter(lengths), capacity)
            placed = packing.follow_plan(plan, np.arange(len(lengths)))
            assert placed["sequence_id"].nunique() == _best_fit(lengths, capacity)
    texts = ODD + _random_texts(60, 50)
    pieces = packing.cut_pieces(_docs(spark, texts), BYTE_BPE, capacity=64)
    clashing = pieces.withColumn("place", F.lit("p")).withColumn("offset", F.lit("o"))
    rows = packing.pack(clashing, 64).toPandas()
    assert (rows["place"] == "p").all()
    assert rows["sequence_id"].nunique() == _best_fit(rows["length"], 64)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    library = Tokenizer.from_file(BYTE_BPE)
    for i, text in enumerate(texts[:-1]):
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert (own["length"][1:] == 64).all()
    assert packing.pack(pieces.where("false"), 64).count() == 0


def test_token_store_round_trip(spark, tmp_path, monkeypatch):
    texts = ODD + _random_texts(40, 50)
    docs = _docs(spark, texts).dropDuplicates(["doc_id"])
    token_store.write_tokens(token_store.tokenize(docs, WORD_BPE), f"{tmp_path}/a")
    library, start = Tokenizer.from_file(WORD_BPE), 0
    for r in token_store.read_tokens(spark, f"{tmp_path}/a").orderBy("doc_id").collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["start"] == start
        start += len(ids)
    token_store.write_tokens(token_store.tokenize(docs.where("false"), WORD_BPE), f"{tmp_path}/b")
    assert token_store.read_tokens(spark, f"{tmp_path}/b").count() == 0


def test_words_are_encoded_once_for_all_texts():
    asked = []
    found = token_store.encode_words(pa.array(["a b a", None, "b\nc a", ""]), lambda w: asked.append(w) or w.upper().encode())
    assert found.to_pylist() == [b"ABA", b"", b"BCA", b""]
    assert sorted(asked) == ["", "a", "b", "c"]


def test_blocks_decode_from_every_checkpoint():
    ids = np.random.default_rng(4).zipf(1.3, 600_000).clip(max=40_000).astype(np.uint32)
    coder = token_store.Coder(token_store.scale(np.bincount(ids)))
    words, marks = coder.encode(ids)
    for i in range(3):
        assert (coder.decode(words, marks, len(ids), i) == ids[i * token_store.CHECKPOINT:]).all()


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _confirmed(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "card":
        double = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0
    return {"email": True, "phone": 8 <= len(digits) <= 15,
            "ip": kind != "ip" or all(int(p) <= 255 for p in value.split("."))}[kind]


def test_personal_data_equals_plain_patterns(spark):
    # Numbers and addresses made up for this test, or public examples.
    signs = ["1", "25", "300", ".", ".", "@", "a", "b.c", " ", "-", "+", "é", "😀", "4111 1111 1111 1111",
             "5500-0000-0000-0004", "+49 (30) 123456", "1.2.3.4", "x@y.de"]
    texts = [None, "", *_random_texts(1_500, 25, signs=signs)]
    long = ["a@" + "b." * 30_000, "1 " * 30_000, "a" * 100_000, "1.2.3.4 " * 3_000]
    more = ["GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32", "call 555-123-4567 or 555-123-9999"]
    rows = _docs(spark, texts + long + more).select("doc_id", pii.personal_data(F.col("text")).alias("p")).collect()
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["p"]] for r in rows}
    for i, text in enumerate(texts):
        want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _confirmed(k, m[0])]
        assert [s for s in found[i] if s[0] in PATTERNS] == want
    assert len(found[len(texts) + 3]) == 3_000
    assert found[len(found) - 2] == [("iban", 0, 27)] and found[len(found) - 1] == [("local_phone", 5, 17)]


def test_queries_on_odd_tables(spark, data_root):
    from tripwise.llm import queries

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = queries.token_round_trip(spark, f"{data_root}/odd").collect()
    assert len(rows) == docs.count()
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)
    for job in (queries.document_secrets, queries.document_personal_data, queries.near_duplicate_documents):
        assert job(spark, f"{data_root}/odd").count() == docs.count()
