"""The columns that the corpus jobs return, against plain versions over small stored tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from delaylab.llm import jobs

SHARED = "The same long passage stands in many documents of this folder, word for word, and nobody knows who wrote it first. "
# All personal data below are made up.
DATA = "Write to a.b@c-d.org or x@y, call +1 (826) 555-4081 or +12, ping 10.0.0.255 or 10.0.0.256, pay with 4111 1111 1111 1111 or 4111 1111 1111 1112."
TEXTS = [
    None, "", " \n\t", "one", "One TWO three four five", "one two three four five", SHARED, f"é🙂 {SHARED}{SHARED}", DATA, f"{SHARED}\n{DATA}",
    " ".join(f"w{i * i}" for i in range(3000)), " ".join(f"w{i * i}" for i in range(2999)), "a" * 5000, "ÀB àb " * 40,
    "Call +1 (843) 555-7672 10.0.0.1 now, card 4111 1111 1111 1111 22.",
]
URLS = {  # url: host, path, rule, and the verdict that the rule gives
    "http://a.org/x?q": ("a.org", "/x", "org/", "allow"), "HTTP://Example.ORG/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
    "x://www.example.org/en/1#f": ("www.example.org", "/en/1", "example.org/en/1", "block"), "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
    "http://b.com/de/9": ("b.com", "/de/9", "com/de/", "block"), "http://b.com/en": ("b.com", "/en", None, "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://org": ("org", "", None, "allow"),
    "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    save("documents", [(3 * i, text, "en", "web", 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(3 * i, i % 2, 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int")
    save("pages", [(i, url, "") for i, url in enumerate(URLS)], "page_id long, url string, html string")
    return path


def rows(df, *columns):
    return {x[0]: tuple(x[1:]) for x in df.select(*columns).collect()}


def test_scores_say_which_documents_were_held_out(spark, folder):
    found = rows(jobs.score_document_quality(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert {i: x[0] for i, x in found.items()} == {3 * i: zlib.crc32(str(3 * i).encode()) % 4 == 2 for i in range(len(TEXTS))}
    assert all(0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in found.values())


def test_the_longest_rule_decides(spark, folder):
    found = rows(jobs.judge_page_hosts(spark, folder), "page_id", "host", "path", "rule", "verdict")
    assert found == dict(enumerate(URLS.values()))


def test_token_ids_come_back(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = {}, 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[3 * i] = (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    assert rows(jobs.encode_documents(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_repeated_strings_are_gone_from_the_digests(spark, folder):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(x for x, y in zip(data, gone, strict=True) if not y)
        expected[3 * i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert rows(jobs.remove_repeated_strings(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_fingerprints_and_groups(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 4) for x in prints]
    expected = {3 * i: (f"{x:016x}", 3 * group[i]) for i, x in enumerate(prints)}
    assert rows(jobs.group_near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def test_basic_personal_data(spark, folder):
    digits = lambda x: re.sub("[^0-9]", "", x)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    expected = {}
    for i, text in enumerate(TEXTS):
        spans = {kind: [m.span() for m in re.finditer(form, text or "") if good(m[0])] for kind, (form, good) in kinds.items()}
        listed = ",".join(f"{kind}:{start}:{end}" for kind, found in spans.items() for start, end in found)
        expected[3 * i] = (set(filter(None, listed.split(","))), listed)
    found = rows(jobs.locate_personal_data(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    for i, (spans, listed) in expected.items():
        assert spans <= set(found[i][5].split(","))  # the job also finds what the plain patterns don't
        assert found[i][4] == hashlib.sha256(listed.encode()).hexdigest()
        assert found[i][:4] == tuple(listed.count(f"{kind}:") for kind in kinds)
    assert found[24][:4] == (1, 1, 1, 1)
    assert "phone" in found[42][5] and found[42][3] == 0
