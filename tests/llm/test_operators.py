"""Each corpus operator against a plain version of itself, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaylab.llm import (
    contamination, hosts, packing, pii, quality, repeats, simhash, token_files, token_totals, tokens,
)

SCHEMA = "doc_id long, text string, source string, score string, start string"
RNG = np.random.default_rng(7)
WORDS = ["river", "stone", "Éclair", "of", "the", "lamp", "über", "seven", "cloud", "and", "bread", "ñandú"]


def sentence(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


# Texts that are made up for these tests: null, empty, blank, long, repeated and nearly repeated ones.
LONG = sentence(400)
TEXTS = [
    None, "", " \n\t ", "a", LONG, LONG, LONG.replace("river", "lake", 1), sentence(60) + "\n" + LONG[100:900],
    "same line\nsame line\n" + sentence(80), "é" * 300, "ab" * 150, "🙂 " * 40, sentence(3), sentence(9000), "x\0y <|endoftext|> ΣΑΣ İ.",
]
ROWS = [(i, text, "host" if i % 3 else None, "clash", "clash") for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """A row twice, and one without an id."""
    return spark.createDataFrame([ROWS[4], ROWS[4], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeats_match_a_scan_of_all_strings(docs, odd_rows, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        spans = [match.span() for match in re.finditer(b"\1+", bytes(covered))]
        expected[i] = (len(data), spans, bytes(x for x, y in zip(data, covered, strict=True) if not y))
    found = {x.doc_id: (x.n_bytes, [tuple(span) for span in x.spans], bytes(x.kept)) for x in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert [len(x.spans) for x in repeats.remove_repeats(odd_rows).collect()] == [0, 0]
    assert repeats.remove_repeats(nothing).count() == 0


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


@pytest.mark.parametrize("shard_rows", [8192, 2])
def test_near_duplicates_match_all_pairs(docs, shard_rows):
    prints = [plain_simhash(text) for text in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs, shard_rows=shard_rows).collect()
    assert {x.doc_id: (x.fingerprint % (1 << 64), x.component_id) for x in found} == dict(enumerate(zip(prints, group, strict=True)))


def test_near_duplicates_of_odd_rows(odd_rows, nothing):
    assert simhash.near_duplicates(odd_rows).count() == 3
    assert simhash.near_duplicates(nothing).count() == 0


def test_tree_search_finds_every_near_pair():
    base = RNG.integers(0, 1 << 63, 6, np.uint64)
    prints = np.unique(np.concatenate([x ^ (np.uint64(1) << RNG.integers(0, 64, 60).astype(np.uint64)) for x in base]))
    shard = np.sort(RNG.integers(0, 3, len(prints)))
    shard = np.unique(shard, return_inverse=True)[1]
    found = {(min(a, b), max(a, b)) for x, y in simhash.near_pairs(shard, prints, 2, 50) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    pairs = combinations(range(len(prints)), 2)
    assert found == {(a, b) for a, b in pairs if shard[a] == shard[b] and int(prints[a] ^ prints[b]).bit_count() <= 2}


def test_packed_ids_come_back():
    for _ in range(50):
        counts = RNG.integers(0, 600, 4)
        ids = RNG.integers(0, 1 << 17, counts.sum()) >> RNG.integers(0, 17, counts.sum())
        words, sizes, escapes = token_files.pack(ids, counts)
        n = np.concatenate([np.minimum(token_files.BLOCK, count - np.arange(0, count, token_files.BLOCK)) for count in counts])
        assert token_files.unpack(words, sizes, n.astype(np.int64), escapes).tolist() == ids.tolist()


def test_token_files_hold_the_library_ids(spark, docs, nothing, tokenizer, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/a", tokenizer, 1, file_docs=4)
    stored = token_files.with_starts(token_files.read_token_files(spark, f"{tmp_path}/a")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(tokenizer), 0
    for row, text in zip(stored, TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens, row.start) == (ids, len(ids), start)
        start += len(ids)
    token_files.write_token_files(nothing, f"{tmp_path}/b", tokenizer, 1)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_bucket_lengths_pad_least():
    for _ in range(40):
        lengths = np.unique(RNG.integers(1, 30, 8))
        counts, buckets = RNG.integers(1, 9, len(lengths)), int(RNG.integers(1, 5))
        padding = lambda limits, l=lengths, c=counts: sum(int(n) * (min(x for x in limits if x >= size) - int(size)) for size, n in zip(l, c, strict=True))
        choices = [(*x, lengths[-1]) for k in range(min(buckets, len(lengths))) for x in combinations(lengths[:-1], k)]
        found = packing.best_lengths(lengths, counts, buckets)
        assert len(found) <= buckets and padding(found) == min(map(padding, choices))


def test_batches_hold_every_token_once(docs, odd_rows, nothing, tokenizer):
    counted = tokens.with_token_counts(docs, tokenizer)
    rows = packing.pack(counted, context=64, buckets=3, batch_tokens=256, share_rows=10).collect()
    assert sum(x.n_tokens for x in rows) == counted.agg(F.sum("n_tokens")).first()[0]
    assert len({(x.doc_id, x.start) for x in rows}) == len(rows) and all(x.n_tokens <= x.bucket for x in rows)
    for bucket in {x.bucket for x in rows}:
        sizes = Counter(x.batch for x in rows if x.bucket == bucket)
        full = [256 // bucket] * (len(sizes) - 1)
        assert [sizes[i] for i in range(len(sizes) - 1)] == full and sizes[len(sizes) - 1] <= 256 // bucket
    assert packing.pack(tokens.with_token_counts(odd_rows, tokenizer)).count() == 3
    assert packing.pack(tokens.with_token_counts(nothing, tokenizer)).count() == 0


def test_benchmark_passages_are_found_despite_edits(spark, odd_rows, nothing):
    item, other = sentence(40), sentence(40)
    edited = item.replace(" ", "\n", 5).upper().replace("STONE", "STONES", 2)
    rows = [(0, f"{LONG} {item}. {LONG}"), (1, f"before {edited} behind"), (2, LONG), (3, None), (4, ""), (5, item[: len(item) // 3])]
    found = contamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short")], "item_id long, text string"),
    ).collect()
    assert {(x.doc_id, x.item_id, x.edits > 0) for x in found} == {(0, 7, False), (1, 7, found[[x.doc_id for x in found].index(1)].edits > 0)}
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert contamination.contaminated(odd_rows, items).count() == 0
    assert contamination.contaminated(nothing, items).count() == 0
    assert contamination.contaminated(odd_rows, items.limit(0)).count() == 0


def test_copied_parts_of_an_item_are_found_at_every_offset():
    letters = np.random.default_rng(3).integers(97, 123, 400).astype(np.uint8)  # made up
    item, other, run = letters[:200].tobytes().decode(), letters[200:].tobytes().decode(), 85
    copies = [f"{other} {item[at : at + run]} {other}".encode() for at in range(len(item) - run + 1)]
    ends = np.cumsum([len(text) for text in copies])
    row, _, edits = contamination.matches(np.frombuffer(b"".join(copies), np.uint8), ends, contamination.passages([1], [item]))
    assert set(row[edits == 0].tolist()) == set(range(len(copies)))


@pytest.mark.parametrize("change", [
    lambda x: x, lambda x: x.replace(" ", "\u00a0"), lambda x: re.sub(r"((?:\S+ ){6})", "\\1\u2014 ", x),
    lambda x: re.sub(r"(\S+ \S+ \S+) (\S+)", "\\1 \u201c\\2\u201d", x), lambda x: "\ufeff" + x.replace(" ", " \u3000"),
])
def test_typographic_marks_and_spaces_hide_no_passage(change):
    texts = [sentence(40) for _ in range(20)]
    known = contamination.passages(list(range(20)), texts)
    copies = [f"{sentence(9)} {change(text)} {sentence(9)}".encode() for text in texts]
    row, passage, edits = contamination.matches(np.frombuffer(b"".join(copies), np.uint8), np.cumsum([*map(len, copies)]), known)
    assert {(i, int(known.items[p])) for i, p, e in zip(row.tolist(), passage, edits, strict=True) if e == 0} >= {(i, i) for i in range(20)}


def test_host_and_path(spark):
    urls = {None: ("", ""), "no host": ("", ""), "http://A.org": ("a.org", ""), "x://É.Com/p?q#r": ("É.com".replace("É", "É"), "/p"), "a://b://c/d#e": ("b:", "//c/d")}
    found = hosts.with_host_and_path(spark.createDataFrame([(x,) for x in urls], "url string")).collect()
    assert {x.url: (x.host, x.path) for x in found} == urls


def test_bad_hosts_are_blocked_and_rules_override(spark, nothing):
    rows = [(i, f"http://{host}/p/{i}", bad) for i, (host, bad) in enumerate(
        [("bad.spam.com", 1)] * 40 + [("new.spam.com", None)] + [(f"h{i}.fine.net", 0) for i in range(40)] * 2 + [("ok.spam.com", 1)] * 30 + [("", None)]
    )] + [(999, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad int")
    found = {x.host: x for x in hosts.judge_pages(pages, [hosts.Rule("allow", "ok.spam.com", "/p/")]).collect()}
    assert (found["bad.spam.com"].verdict, found["h1.fine.net"].verdict) == ("block", "allow")
    assert found["new.spam.com"].bad_share > found["h1.fine.net"].bad_share
    assert (found["ok.spam.com"].rule, found["ok.spam.com"].verdict) == ("ok.spam.com/p/", "allow")
    assert hosts.judge_pages(pages.limit(0), []).count() == 0


def test_a_host_twice_as_bad_as_usual_is_blocked(spark):
    """Where few pages are bad at all, each host has many, and the urls look alike."""
    rows = [(i, f"http://site{i % 20}.example.com/en/{i}.html", int(i % (3 if i % 20 == 7 else 11) == 0), "clash") for i in range(6000)]
    pages = spark.createDataFrame(rows + rows[:50], "page_id long, url string, bad int, host string")
    found = hosts.judge_pages(pages, [])
    assert {x.host for x in found.where("verdict = 'block'").collect()} == {"site7.example.com"} and found.count() == 6050
    assert hosts.judge_pages(pages, [], worse=20.0).where("verdict = 'block'").count() == 0


def test_suffixes_part_registered_domains(spark):
    """Pages of one domain tell about its other hosts, but not those under a public suffix."""
    rows = [(f"h{i % 9}.{site}.shops.test", int(site == "bad")) for site in ("bad", "good", "fine") for i in range(60)] + [("new.bad.shops.test", None)]
    pages = spark.createDataFrame(rows, "host string, bad int")
    share = lambda suffixes: hosts.host_reputation(pages, suffixes).where("host = 'new.bad.shops.test'").first().bad_share
    assert share(["shops.test"]) > 0.8 and share([]) < 0.5


def test_personal_data_spans():
    # All data below are made up.
    text = "a@b.c_d@e.org 1.2.3.4.5 999.1.1.1 or 4111 1111-1111 1111 +1 (017) 555-7713 GB82 WEST 1234 5698 7654 32"
    found = {(x.kind, text[x.start : x.end]) for x in pii.find_spans(text)}
    assert found == {
        ("email", "a@b.c"), ("email", "_d@e.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (017) 555-7713"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    }
    key = hashlib.sha1(b"made up").hexdigest()
    assert [x.kind for x in pii.find_spans(f"token = {key}")] == ["secret"] and pii.find_spans(f"commit {key}") == []
    assert pii.redacted("to a@b.c!") == "to [email]!" and pii.redacted(None) is None and pii.find_spans("9" * 100_000) == []


def test_ibans_end_at_their_countrys_length():
    # All accounts and codes below are made up or taken from the format's public examples.
    spaced, plain = "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"
    listed = lambda text: [text[x.start : x.end] for x in pii.find_spans(text) if x.kind == "iban"]
    assert listed(f"{spaced} BIC WESTGB2L") == listed(f"to AB12 {spaced} now") == [spaced]
    assert listed(f"{plain} EUR 500") == [plain] and listed(f"{plain} {spaced} 7") == [plain, spaced]
    assert listed("NO93 8601 1117 947 NOK 20") == ["NO93 8601 1117 947"] and listed(f"{plain}0") == []
    assert pii.redacted(f"pay {spaced} BIC WESTGB2L") == "pay [iban] BIC WESTGB2L"


def test_long_secrets_are_found_whole():
    key = "made0up1" * 100  # made up
    assert pii.redacted(f"token = {key}.") == "token = [secret]."


def test_numbers_beside_others_are_found():
    # All data below are made up.
    for text, clean in {
        "call +1 (826) 555-4081 10.20.30.40 now": "call [phone] [ip] now",
        "card 4111 1111 1111 1111 22": "card [card] 22", "12 4111111111111111 7": "12 [card] 7",
        "1234 4111 1111 1111 1111 5": "1234 [card] 5", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16": None, "+1 2 " + "3" * 40: None,
        'password: "hunter2-x/y+z"': 'password: "[secret]"', "API_KEY=ab/c+d-9": "API_KEY=[secret]", "the secret: nobody knows": None,
    }.items():
        assert pii.redacted(text) == (clean or text)


def test_personal_data_tables(docs, odd_rows, nothing):
    assert pii.personal_data(docs).count() == len(ROWS) and pii.redact(docs).columns == docs.columns
    assert pii.redact(odd_rows).count() == 3 and pii.personal_data(nothing).count() == 0


def test_classifier_tells_held_out_rows_apart(spark, docs, nothing):
    rows = [(i, sentence(40) if i % 2 else re.sub(r"\b ", "$$$ ", sentence(40)), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.train(table.drop("quality"), table.where("doc_id < 200").select("doc_id", "quality"))
    held = quality.score(table.where("doc_id >= 200"), weights).collect()
    assert sum((x.score >= 0.5) == (x.quality == 1) for x in held) >= 98
    assert all(0 <= x.score <= 1 for x in quality.score(docs, weights).collect())
    none = quality.train(nothing, table.select("doc_id", "quality"))
    assert {x.score for x in quality.score(docs, none).collect()} == {0.5}


def test_batches_count_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    commit = lambda rows, name: token_totals.commit_changes(spark.createDataFrame(rows, schema), str(tmp_path / "t"), name)
    commit([("a", "en", "t", None, 10), ("a", "en", "t", None, 5), (None, "de", "t", None, 3)], "1")
    for _ in range(2):
        commit([("a", "en", "t", 10, 12), ("a", "en", "t", 5, None), (None, "de", "t", 3, None)], "2")
    commit([], "3")
    assert [tuple(x) for x in token_totals.token_totals(spark, str(tmp_path / "t")).collect()] == [("a", "en", "t", 1, 12)]
