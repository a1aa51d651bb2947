"""Text operators against brute-force versions and exact round trips, on small made-up documents."""

import base64
import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm import bpe, components, packing, pii, repeats, secret_scan, simhash, sketches, wordwise

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_tiktoken_and_decode_to_the_same_bytes(documents, texts, tokenizers):
    lines = (tokenizers / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines)}
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    file = str(tokenizers / "byte_bpe_50k.json")
    rows = bpe.decode(bpe.encode(documents, file, offsets=True), file).collect()
    found = sorted((r.doc_id or 0, r.ids, bytes(r.decoded)) for r in rows)
    assert found == sorted((i or 0, reference.encode_ordinary(t), t.encode()) for i, t in texts)
    by_id = dict(texts)
    for r in rows:
        assert all(0 <= s.start < s.end <= len(by_id[r.doc_id]) for s in r.offsets)


def brute_fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_classes(documents, texts):
    found = {(r.doc_id, r.print % 2 ** 64): r.component_id for r in simhash.near_duplicates(documents).collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts}
    assert set(found) == set(prints.items())
    by_id = {i: c for (i, _), c in found.items()}
    assert by_id[2] == by_id[3] == by_id[4] == 2 and by_id[8] == by_id[6] == 6 and by_id[None] is None


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_equal_all_pairs(spark, bits):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 20).tolist()
    values = {c ^ sum(1 << int(b) for b in set(rng.integers(0, 62, n))) for c in centres for n in (0, 1, 2, 3, 4) for _ in range(4)}
    frame = spark.createDataFrame([(v,) for v in values], "print long")
    links = simhash.near_links(frame) if bits == 2 else simhash._closer_links(frame, bits)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    classes = {v: v for v in values}
    for _ in values:
        new = {v: min(classes[w] for w in values if (v ^ w).bit_count() <= bits) for v in values}
        if new == classes:
            break
        classes = new
    assert {v: found.get(v, v) for v in values} == classes


def test_long_path_is_one_component(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in components.connected_components(edges).collect()} == {0}


def test_a_word_is_tokenized_once_whatever_its_case_and_punctuation(tokenizers):
    encoder = wordwise.WordwiseEncoder(str(tokenizers / "word_bpe_49k.json"), False)
    encoder.encode(["Spring spring, SPRING!\nSpring... (spring) spring's", "École, école."])
    assert sorted(word for word in encoder.words if word.isalpha()) == ["spring", "école"]


@pytest.mark.parametrize("spaces_are_tokens, name", [(False, "word_bpe_49k.json"), (True, "byte_bpe_50k.json")])
def test_words_give_the_ids_of_the_whole_text(tokenizers, monkeypatch, spaces_are_tokens, name):
    monkeypatch.setattr(wordwise, "MAX_REMEMBERED_WORDS", 20)
    whole = Tokenizer.from_file(str(tokenizers / name))
    whole.encode_special_tokens = True
    encoder = wordwise.WordwiseEncoder(str(tokenizers / name), spaces_are_tokens)
    # Made-up texts: contractions, runs of punctuation, capitals that marks join, other scripts and white space.
    parts = ["Don't", "rock'n'roll", "'sam's.'", "I'LL,", "a!?b", "...", "H\u0331a", "T\u0308,", "I\u0307.", "İs", "ΟΔΟΣ.", "e\u0301,",
             "q\u0301!", "a<\u0338b", "ÀÉÞß,µª.", "×÷", "x_y", "3.14", "1,2", "<|endoftext|>", "漢字,か\u3099", "\x1c", "a\x1cb", "\x00,", "\xa0",
             "\u2003", "\r\n", "\n", "\t", "", "😀!", "z" * 70 + ","]
    rng = np.random.default_rng(1)
    latin = [x for x in parts if all(c <= "\xff" for c in x)]
    texts = [*parts, *(rng.choice([" ", "", "\n"]).join(rng.choice(some, 12)) for some in (parts, latin) for _ in range(400))]
    found = [ids for i in range(0, len(texts), 50) for ids in encoder.encode(texts[i:i + 50])]
    assert found == [np.array(x.ids, dtype="<u4").tobytes() for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_packing_holds_every_piece_once(documents, texts, tokenizers):
    file = str(tokenizers / "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    rows = packing.token_pieces(documents, file).collect()
    pieces = defaultdict(set)
    for r in rows:
        pieces[r.doc_id].add((r.start, bytes(r.ids)))
    for i, text in texts:
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        assert b"".join(x for _, x in sorted(pieces[i])) == ids.tobytes()
    places = defaultdict(list)
    for r in packing.pack_documents(documents, file).collect():
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(map(len, places.values())) == len(rows)


def test_plan_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(5)
    histogram = dict(zip(*(x.tolist() for x in np.unique(rng.integers(1, 700, 5000), return_counts=True))))
    plan = packing.plan_sequences(histogram, 1000)
    held = defaultdict(int)
    for pattern, copies in plan.items():
        assert sum(pattern) <= 1000
        for length in pattern:
            held[length] += copies
    assert dict(held) == histogram
    assert plan.total() <= 1.01 * sum(k * v for k, v in histogram.items()) / 1000 + 1


def test_sketches_estimate_containment():
    words = [f"w{i}" for i in range(4000)]
    short, long_ = (sketches.kept_hashes(" ".join(x)) for x in (words[:800], words))
    assert sketches.containment(short, long_) == 1
    assert abs(sketches.containment(sketches.kept_hashes(" ".join(words[400:1200])), short) - 0.5) < 0.15
    assert set(short) <= set(sketches.merge(short, long_))
    assert sketches.containment(sketches.kept_hashes(None), sketches.kept_hashes(" ")) == 1
    assert sketches.containment(sketches.kept_hashes(""), short) == 0
    found = [sketches.containment(sketches.kept_hashes(" ".join(words[i:i + 20])), long_) for i in range(0, 4000, 20)]
    assert np.mean(found) > 0.9  # twenty words within four thousand
    assert sketches.containment(sketches.kept_hashes("A  b\tc"), sketches.kept_hashes("a b c")) == 1


def test_fingerprints_beside_edited_and_next_texts(spark, documents, texts):
    """Every document against plain Python, dealt into several blocks."""
    edit = lambda own, following: own[:len(own) // 2] + following[:9]
    ordered = sorted(texts, key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))
    expected = []
    for i, (doc_id, text) in enumerate(ordered):
        following = ordered[(i + 1) % len(ordered)][1]
        own, edited, other = map(sketches.kept_hashes, (text, edit(text, following), following))
        expected.append((doc_id, len(text), hashlib.sha256(edit(text, following).encode()).hexdigest(), own.tobytes().hex(), edited.tobytes().hex(),
                         sketches.containment(own, edited), sketches.containment(own, other)))
    found = sketches.compare_with_next(documents, edit)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert sketches.compare_with_next(documents.limit(0), edit).count() == 0


def test_priced_combinations_beat_best_fit():
    """Most sequences come from the linear program, and fewer are needed where the longest pieces don't go together."""
    rng = np.random.default_rng(4)
    awkward = Counter(rng.choice([683, 700, 650, 1000, 400], 3000).tolist())
    plan = packing.plan_sequences(awkward, 2048)
    assert plan.total() < 0.98 * packing.best_fit(awkward, 2048).total()
    assert Counter(x for pattern, n in plan.items() for x in pattern for _ in range(n)) == awkward and max(map(sum, plan)) <= 2048


def test_columns_keep_their_names_and_values(spark):
    """Whatever they are called."""
    passage = "a passage that is long enough to be found again in another text. "
    frame = spark.createDataFrame([(i, passage + end, *"abcde") for i, end in ((1, "x"), (2, "y"))],
                                  "doc_id long, text string, _key string, _part string, _spans string, _row string, _text string")
    found = repeats.remove_repeats(frame, as_text=True).orderBy("doc_id").collect()
    assert [tuple(r)[2:7] for r in found] == [tuple("abcde")] * 2 and [r.repeats.kept for r in found] == [passage + "x", "y"]


def test_personal_data(documents):
    found = {r.doc_id: r.s for r in pii.find_personal_data(documents).select("doc_id", pii.joined_spans(F.col("base")).alias("s")).collect()}
    assert found[11] == "email:9:28,ip:56:64,phone:32:49"
    assert found[12] == "card:5:24"
    assert found[2] == found[3] == found[9] == ""


def test_weak_supervision_adds_contact_data_only(spark):
    """Numbers and addresses are made up.  National numbers join the exact ones, order numbers of the same form don't."""
    number = lambda i: f"{212 + i % 700} 555 0{100 + i % 900}"
    texts = [f"you can call me: {number(i)} today" for i in range(40)] + [f"your order no. {number(i)} was sent" for i in range(40)]
    texts += [f"please phone +1 (212) 555-0{100 + i}" for i in range(20)] + [f"see invoice +99 {i} 000000000 there" for i in range(5)]
    frame = spark.createDataFrame(list(enumerate(texts + ["write to ann [at] example [dot] com", "mail bob@example.org or bob at home"])), "doc_id long, text string")
    found = {r.doc_id: (len(r.base), len(r.spans)) for r in pii.find_personal_data(frame).collect()}
    assert {found[i] for i in range(40)} == {(0, 1)} and {found[i] for i in range(40, 80)} == {(0, 0)} and {found[i] for i in range(80, 100)} == {(1, 1)}


def test_vote_reliabilities_follow_the_majority():
    chance = pii.reliabilities({(1, 1, 1): 80, (-1, -1, -1): 100, (1, 1, 0): 5, (-1, -1, 1): 5})
    assert chance[1, 1, 1] > 0.9 > 0.1 > chance[-1, -1, -1] and chance[1, 1, 0] > 0.5 > chance[-1, -1, 1]


@pytest.mark.parametrize("fan_out", [2, 256])  # with and without steps between ranges of blocks
def test_repeats_equal_brute_force(documents, texts, fan_out):
    seen: dict[bytes, int] = {}
    expected = {}
    for i, text in sorted({(i, t) for i, t in texts if i is not None}):
        data, removed = text.encode(), np.zeros(len(text.encode()), dtype=bool)
        windows = [data[s:s + 50] for s in range(len(data) - 49)]
        for s, window in enumerate(windows):
            removed[s:s + 50] |= window in seen
        seen.update(dict.fromkeys(windows, i))
        expected[i] = bytes(np.frombuffer(data, dtype=np.uint8)[~removed])
    rows = repeats.remove_repeats(documents, fan_out=fan_out).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: bytes(r.repeats.kept) for r in rows} == expected | {None: b"no id here"}


def test_waiting_entries_are_held_once_while_they_are_settled():
    n = 1_000_000
    parts = ((np.random.default_rng(i).integers(0, 2 ** 62, (5, n // 10), dtype=np.uint64), 0) for i in range(10))
    tracemalloc.start()
    try:
        assert sum(map(sum, (batch["n"].to_pylist() for batch in repeats._send(parts, 8, 1)))) == n
        assert tracemalloc.get_traced_memory()[1] < 4.2 * 40 * n  # an entry has 40 bytes
    finally:
        tracemalloc.stop()


def test_repeats_of_texts_that_share_an_id(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, first), (2, first + " x"), (2, second), (2, second + third), (2, second), (3, "y " + second), (3, third), (-4, third)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), as_text=True).collect()
    left = sorted((r.doc_id, r.text, r.repeats.kept) for r in found)
    expected = {(2, first + " x"): " x", (2, second + third): second, (3, "y " + second): "y ", (3, third): ""}
    assert left == sorted((i, text, expected.get((i, text), text)) for i, text in rows)


def test_secrets_are_told_from_digests_and_words(spark):
    """The keys and digests are made up."""
    rng = np.random.default_rng(1)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))
    rows = [(f'then token = "{key()}" follows',) for _ in range(60)] + [(f"commit {key()} and sha1 sum",) for _ in range(60)]
    rows += [("unbelievablylongwordinatext here",), (None,), ("",)]
    frame = spark.createDataFrame(rows, "text string")
    forest = secret_scan.train_forest(secret_scan.labelled_findings(frame))
    assert forest
    found = frame.withColumn("secrets", secret_scan.find_secrets(F.col("text"), forest))
    assert found.where("size(secrets) > 0").count() == 60
    for r in found.withColumn("clean", secret_scan.redact(F.col("text"), forest)).collect():
        if r.text and "token" in r.text:
            assert r.clean == 'then token = "[SECRET]" follows'
        else:
            assert r.clean == r.text


def test_the_forest_decides_about_names_and_lone_keys(spark):
    """The keys are made up.  Without a forest the lone keys would stay and the plain words go."""
    rng = np.random.default_rng(3)
    key = lambda: "".join(rng.choice(list("abcdefghkmnpqrstuvwxyzABCDEFGH0123456789"), 36))
    prose = [(f"about {''.join(rng.choice(list('aeinorst'), 20))} in a text", None) for _ in range(100)]
    frame = spark.createDataFrame(prose + [(f'api_key = "{key()}"', None) for _ in range(60)], "text string, secret string")
    forest = secret_scan.train_forest(secret_scan.labelled_findings(frame))
    lone, words = key(), "pleaseaskyouradministrator"
    assert secret_scan._secrets(f"it was {lone} once", forest) and not secret_scan._secrets(f"it was {lone} once", [])
    assert not secret_scan._secrets(f'token = "{words}"', forest) and secret_scan._secrets(f'password = "{words}"', forest)


def test_assigned_secrets_are_found_beside_harmless_signs(spark):
    """The keys and passwords are made up."""
    rng = np.random.default_rng(2)
    key = lambda: "".join(rng.choice(list("ABCDEFabcdef0123456789"), 38)) + "/x/Y9"
    digests = [(f"commit {rng.bytes(20).hex()} follows", None) for _ in range(200)]
    keys = [f(k) + (k,) for f in (lambda k: (f'secret_key = "{k}"',), lambda k: (f"Authorization: Bearer {k} https://a.example/v1",),
                                  lambda k: (f"guidance on conversion, api_key: {k}",)) for k in (key(), key())]
    passwords = [('password = "hunter2!"', "hunter2!"), ("'db_passwd': 'p;w d'", "p;w d"), ('pwd="correct horse battery staple"',
                                                                                       "correct horse battery staple")]
    others = [('"author": "Jane Doe"', None), ('"tokenizer": "small2"', None), ('password = "${DB_PASSWORD}"', None)]
    frame = spark.createDataFrame(digests + keys + passwords + others, "text string, secret string")
    forest = secret_scan.train_forest(secret_scan.labelled_findings(frame))
    assert forest
    for r in frame.withColumn("clean", secret_scan.redact(F.col("text"), forest)).collect():
        assert r.clean == (r.text.replace(r.secret, "[SECRET]") if r.secret else r.text)


def test_empty_tables_give_empty_results(spark, documents, tokenizers):
    none = documents.where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, str(tokenizers / "word_bpe_49k.json")).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert pii.find_personal_data(none).count() == 0
    assert bpe.encode(none, str(tokenizers / "byte_bpe_50k.json")).count() == 0
    assert secret_scan.train_forest(secret_scan.labelled_findings(none)) == []
